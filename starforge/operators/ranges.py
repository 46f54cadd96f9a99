"""Summarize integer keys as a few ranges for predicate pushdown and data skipping."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from starforge.runtime.scratch import Landed, land

Range = tuple[int, int]

# Bucketing the key range limits how much data is collected to the driver.
_NUM_BUCKETS = 1 << 14


def land_keys(keys_df: DataFrame, may_repeat: bool = True) -> Landed:
    """Materialize a single integer column as distinct `key`s with `lowest` and `highest` metrics."""
    non_null_df = keys_df.toDF("key").dropna()
    distinct_df = non_null_df.distinct() if may_repeat else non_null_df
    return land(distinct_df, lowest=F.min("key"), highest=F.max("key"))


def covering_ranges(keys: Landed, max_ranges: int = 32) -> list[Range]:
    """Return at most `max_ranges` disjoint ranges covering all keys from `land_keys`.

    The widest gaps are excluded, so one very old key adds a narrow range instead of extending a
    single range over the full history.
    """
    bounds = keys.figures["lowest"], keys.figures["highest"]
    return occupied_ranges(keys.rows, "key", bounds, max_ranges) if keys.count else []


def occupied_ranges(
    df: DataFrame, column: str, bounds: Range, max_ranges: int = 32
) -> list[Range]:
    """Like `covering_ranges`, but for the values of `column` that lie within known `bounds`."""
    lower_bound, upper_bound = bounds
    shift = ((upper_bound - lower_bound) // _NUM_BUCKETS).bit_length()
    bucket_expr = f"IF({in_ranges(column, [bounds])}, shiftright(bigint({column}), {shift}), NULL)"
    # Concatenate the bucket IDs so they transfer from the JVM to Python in a single call.
    buckets_metric = F.expr(
        f"concat_ws(' ', CAST(collect_set({bucket_expr}) AS array<string>)) AS cells"
    )
    observation = Observation()
    df.select(column).observe(observation, buckets_metric).write.format("noop").mode(
        "overwrite"
    ).save()
    buckets = sorted(map(int, observation.get["cells"].split()))
    gaps = [
        (before, after) for before, after in pairwise(buckets) if after - before > 1
    ]
    widest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: max_ranges - 1]
    )
    start_buckets = [*buckets[:1], *(after for _, after in widest_gaps)]
    end_buckets = [*(before for before, _ in widest_gaps), *buckets[-1:]]
    return [
        (max(start << shift, lower_bound), min(((end + 1) << shift) - 1, upper_bound))
        for start, end in zip(start_buckets, end_buckets)
    ]


def in_ranges(column: str, ranges: Sequence[Range]) -> str:
    """Build a standard SQL range predicate that can be pushed down to Parquet or a database."""
    predicate = " OR ".join(
        f"{column} >= {start} AND {column} <= {end}" for start, end in ranges
    )
    return f"({predicate or '1 = 0'})"
