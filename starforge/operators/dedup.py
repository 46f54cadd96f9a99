"""Deduplication by key. Every operator pre-aggregates skewed keys before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.operators.joins import lookup
from starforge.operators.ordered import repeat_rows, with_preceding_totals
from starforge.operators.validation import (
    RULE,
    VALIDATION_COLUMNS,
    Rule,
    valid_rows,
    apply_rules,
)
from starforge.runtime.scratch import materialize

DEDUP_RULE = "dedup"
DUPLICATE_FLAG_COLUMN = "_repeated"


def latest_per_key(
    rows: DataFrame, key: Sequence[str], order_by: str, *extra_aggs: Column
) -> DataFrame:
    """Return the row with the greatest `order_by` for each key, plus any `extra_aggs`.

    `order_by` is a non-null SQL expression, and rows that tie on it must be exact duplicates. Each
    column is aggregated separately so that Spark can prune unused columns.
    """
    columns = rows.columns
    value_aggs = [
        F.expr(f"max_by({name}, {order_by}) AS {name}")
        for name in columns
        if name not in key
    ]
    return rows.groupBy(*key).agg(*value_aggs, *extra_aggs)


def latest_per_key_with_duplicate_flag(
    rows: DataFrame, key: Sequence[str], order_by: str
) -> DataFrame:
    """Like `latest_per_key`, but set `DUPLICATE_FLAG_COLUMN` if the latest row has duplicates.

    `order_by` must be an integer. Breaking ties by ascending and descending row ID selects
    different rows if and only if there are duplicates. This takes one shuffle, whereas counting
    them would take two. The ordering value and row ID are packed into one decimal because a struct
    would force a sort-based aggregation.
    """
    rank_expr = f"CAST({order_by} AS decimal(18,0)) * {2**63}BD"
    has_duplicates = F.expr(
        f"max_by(_row, {rank_expr} + _row) != max_by(_row, {rank_expr} - _row)"
    )
    numbered_df = rows.withColumn("_row", F.monotonically_increasing_id())
    return latest_per_key(
        numbered_df, key, order_by, has_duplicates.alias(DUPLICATE_FLAG_COLUMN)
    ).drop("_row")


def first_seen(
    rows: DataFrame, key: Sequence[str], moment: str, rules: Sequence[Rule]
) -> DataFrame:
    """Validate a batch and mark every row after a key's earliest as a `dedup` reject.

    This applies even if the earliest row is invalid. `occurrence` numbers each key's rows from 1,
    ordered by the `moment` timestamp.
    """
    dedup_rule = Rule(DEDUP_RULE, "occurrence > 1", "an earlier row has the same key")
    return apply_rules(
        _number_occurrences(rows, key, moment, rules), [dedup_rule, *rules]
    ).drop("_valid_before")


def first_valid(
    rows: DataFrame, key: Sequence[str], moment: str, rules: Sequence[Rule]
) -> DataFrame:
    """Validate a batch and mark every row after a key's earliest valid row as a `dedup` reject.

    Earlier rows keep their own validation failure. `occurrence` numbers each key's rows from 1,
    ordered by the `moment` timestamp.
    """
    dedup_rule = Rule(
        DEDUP_RULE, "_valid_before > 0", "an earlier valid row has the same key"
    )
    return apply_rules(
        _number_occurrences(rows, key, moment, rules), [dedup_rule, *rules]
    ).drop("_valid_before")


def _number_occurrences(
    rows: DataFrame, key: Sequence[str], moment: str, rules: Sequence[Rule]
) -> DataFrame:
    """Number each key's rows and count the valid rows preceding each one.

    Rows with the same key and timestamp must be exact duplicates. They are counted, not sorted.
    """
    columns = rows.columns
    distinct_df = latest_per_key(
        rows, [*key, moment], moment, F.expr("count(*) AS _copies")
    )
    validated_df = apply_rules(distinct_df, rules).withColumn(
        "_valid", F.expr(f"int({RULE} IS NULL)")
    )
    totals_df = with_preceding_totals(
        validated_df.drop(*VALIDATION_COLUMNS),
        key,
        moment,
        slices=[f"to_date({moment})"],
        totals={"_before": "_copies", "_valid_before": "_copies * _valid"},
    )
    return repeat_rows(totals_df, [*key, moment], "_copies", "_copy").selectExpr(
        *columns,
        "_before + _copy + 1 AS occurrence",
        "_valid_before + _copy * _valid AS _valid_before",
    )


def reject_unique_conflicts(
    validated_df: DataFrame, target_df: DataFrame, key: str, unique_col: str
) -> DataFrame:
    """Mark rows as `dedup` rejects if their `unique_col` value belongs to another key.

    A value belongs to its key in the target table or, if new, to the lowest key among valid rows.
    Conflicting values are materialized to avoid shuffling the batch for a join with so few rows.
    """
    candidates_df = (
        valid_rows(validated_df)
        .select(unique_col, key)
        .unionByName(
            target_df.selectExpr(unique_col, key, f"{key} AS _holder"),
            allowMissingColumns=True,
        )
    )
    conflicts_df = materialize(
        candidates_df.groupBy(unique_col)
        .agg(
            F.expr(f"coalesce(min(_holder), min({key})) AS _owner"),
            F.expr(f"min({key}) != max({key}) AS _contested"),
        )
        .filter("_contested")
        .drop("_contested")
    )
    conflict_rule = Rule(
        DEDUP_RULE,
        f"{key} != _owner",
        f"{unique_col} %s belongs to %s",
        [unique_col, "_owner"],
    )
    return apply_rules(
        lookup(validated_df, conflicts_df, unique_col), [conflict_rule]
    ).drop("_owner")
