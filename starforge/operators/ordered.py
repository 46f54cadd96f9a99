"""Running totals and lag values over groups too large for one task.

A standard window sorts a whole group in one task. These operators range-partition each group into
slices (by the date of a timestamp or the high bits of an ID), compute the window within each slice,
and combine results across slices using one summary row per slice.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.runtime.session import shuffle_partitions

# Integers in a slice differ only in these low bits, capping it at about 4 million distinct values.
_SLICE_BITS = 22
_COPIES_PER_CHUNK = 100_000


def integer_slices(column: str) -> list[str]:
    """Return coarse-to-fine slice expressions that cap window size for distinct 64-bit integers."""
    return [
        f"shiftright({column}, {2 * _SLICE_BITS})",
        f"shiftright({column}, {_SLICE_BITS})",
    ]


def with_preceding_totals(
    df: DataFrame,
    group: Sequence[str],
    order: str,
    slices: Sequence[str],
    totals: Mapping[str, str],
) -> DataFrame:
    """Add a per-group running sum, excluding the current row, for each SQL expression in `totals`.

    Rows are ordered by `slices`, which are SQL expressions listed coarse to fine, and then by the
    `order` column. Neither the group columns nor the slices may be null.
    """
    slice_cols = {
        f"_slice{level}": F.expr(expression) for level, expression in enumerate(slices)
    }
    value_cols = {name: F.expr(expression) for name, expression in totals.items()}
    sliced_df = df.withColumns({**slice_cols, **value_cols})
    return _compute_prefix_sums(
        sliced_df, list(group), [*slice_cols, order], list(totals)
    ).drop(*slice_cols)


def _compute_prefix_sums(
    df: DataFrame, group: list[str], order: list[str], value_cols: list[str]
) -> DataFrame:
    *slice_cols, sort_col = order
    partition_cols = [*group, *slice_cols]
    preceding_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(sort_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    local_sums_df = df.withColumns(
        {
            name: F.coalesce(F.sum(name).over(preceding_window), F.lit(0))
            for name in value_cols
        }
    )
    if not slice_cols:
        return local_sums_df
    carry_cols = [f"_carry_{name}" for name in value_cols]
    slice_totals_df = df.groupBy(*partition_cols).agg(
        *(F.expr(f"sum({name}) AS _carry_{name}") for name in value_cols)
    )
    return (
        local_sums_df.join(
            _compute_prefix_sums(slice_totals_df, group, slice_cols, carry_cols),
            partition_cols,
        )
        .withColumns({name: F.expr(f"{name} + _carry_{name}") for name in value_cols})
        .drop(*carry_cols)
    )


def with_previous(
    df: DataFrame, group: Sequence[str], timestamp_col: str, columns: Sequence[str]
) -> DataFrame:
    """Add a `previous` struct of `columns` from the group's preceding row by timestamp, or null."""
    partition_cols = [*group, "_day"]
    dated_df = df.withColumns(
        {"_day": F.to_date(timestamp_col), "_values": F.struct(*columns)}
    )
    cross_day_lag = F.lag(F.max_by("_values", timestamp_col)).over(
        Window.partitionBy(*group).orderBy("_day")
    )
    daily_lag_df = dated_df.groupBy(*partition_cols).agg(
        cross_day_lag.alias("_overnight")
    )
    same_day_lag = F.lag("_values").over(
        Window.partitionBy(*partition_cols).orderBy(timestamp_col)
    )
    return (
        dated_df.join(daily_lag_df, partition_cols)
        .withColumn("previous", F.coalesce(same_day_lag, "_overnight"))
        .drop("_day", "_values", "_overnight")
    )


def repeat_rows(
    df: DataFrame, key: Sequence[str], count_col: str, index_col: str
) -> DataFrame:
    """Repeat each row `count_col` times (must be at least 1), adding a zero-based `index_col`.

    Rows are first split into chunks and repartitioned, so no single task explodes a huge count.
    """
    chunk_starts = f"sequence(0, {count_col} - 1, {_COPIES_PER_CHUNK})"
    copy_indices = (
        f"sequence(_chunk, least({count_col}, _chunk + {_COPIES_PER_CHUNK}) - 1)"
    )
    return (
        df.selectExpr("*", f"explode({chunk_starts}) AS _chunk")
        .repartition(shuffle_partitions(df.sparkSession), *key, "_chunk")
        .selectExpr("*", f"explode({copy_indices}) AS {index_col}")
        .drop("_chunk")
    )
