"""Compute change sets for merging a batch into a target table.

A change set is the batch with each row's merge action in `ACTION_COLUMN`. Only inserted, updated
and deleted rows need to be written, so loads are idempotent: reloading a batch writes nothing.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.operators.validation import RULE, apply_rules

ACTION_COLUMN = "_action"
INSERTED = "inserted"
UPDATED = "updated"
DELETED = "deleted"
UNCHANGED = "unchanged"
REJECTED = "rejected"

# Number of hash buckets in which new dimension members are numbered independently.
_SURROGATE_KEY_BUCKETS = 4096


def upsert(
    source_df: DataFrame,
    target_df: DataFrame,
    key: Sequence[str],
    compared: Sequence[str],
    preserved_cols: Sequence[str] = (),
) -> DataFrame:
    """Insert new keys and update those that differ in a `compared` column (null-safe comparison).

    `preserved_cols`, such as a surrogate key, are copied from the target row.
    """
    joined_df = _join_stored(
        source_df, target_df, key, compared, preserved_cols, "left"
    )
    return _with_merge_action(joined_df, compared, _build_change_condition(compared))


def upsert_newer(
    source_df: DataFrame, target_df: DataFrame, key: Sequence[str], timestamp_col: str
) -> DataFrame:
    """Insert new keys and update those whose timestamp is later than the target row's."""
    joined_df = _join_stored(source_df, target_df, key, [timestamp_col], (), "left")
    return _with_merge_action(
        joined_df, [timestamp_col], f"{timestamp_col} > _stored_{timestamp_col}"
    )


def insert_if_absent(
    source_df: DataFrame, target_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Insert new keys and leave existing rows unchanged."""
    return upsert(source_df, target_df, key, compared=())


def insert_valid(validated_df: DataFrame) -> DataFrame:
    """Insert every valid row of a batch that is known to be new."""
    return validated_df.withColumn(
        ACTION_COLUMN, F.expr(f"IF({RULE} IS NULL, '{INSERTED}', '{REJECTED}')")
    )


def synchronize(
    source_df: DataFrame,
    target_df: DataFrame,
    key: Sequence[str],
    compared: Sequence[str],
    preserved_cols: Sequence[str] = (),
) -> DataFrame:
    """Like `upsert`, but also delete target rows whose key is missing from the source."""
    flagged_df = source_df.withColumn("_wanted", F.lit(True))
    joined_df = _join_stored(
        flagged_df, target_df, key, compared, preserved_cols, "full"
    )
    changes_df = _with_merge_action(
        joined_df, compared, _build_change_condition(compared)
    )
    return changes_df.withColumn(
        ACTION_COLUMN, F.expr(f"IF(_wanted, {ACTION_COLUMN}, '{DELETED}')")
    ).drop("_wanted")


def assign_surrogate_keys(
    changes_df: DataFrame, surrogate_key: str, key: Sequence[str], last_key: int
) -> DataFrame:
    """Assign each inserted row a surrogate key greater than `last_key`; other rows keep theirs.

    Rows are hashed into buckets with interleaved sequences: bucket 0 uses offsets 1, 4097, 8193 and
    so on. Buckets fill evenly, so keys are nearly contiguous without a global sort or second pass.
    Assignment depends only on the natural keys, so it is deterministic across task retries.
    """
    bucket = F.pmod(F.xxhash64(*key), F.lit(_SURROGATE_KEY_BUCKETS))
    row_number = F.row_number().over(
        Window.partitionBy("_lane", ACTION_COLUMN).orderBy(*key)
    )
    existing_key = surrogate_key if surrogate_key in changes_df.columns else "NULL"
    new_key = (
        f"{last_key} + (bigint(_place) - 1) * {_SURROGATE_KEY_BUCKETS} + _lane + 1"
    )
    return (
        changes_df.withColumn("_lane", bucket)
        .withColumn("_place", row_number)
        .withColumn(
            surrogate_key,
            F.expr(f"IF({ACTION_COLUMN} = '{INSERTED}', {new_key}, {existing_key})"),
        )
        .drop("_lane", "_place")
    )


def _join_stored(
    source_df: DataFrame,
    target_df: DataFrame,
    key: Sequence[str],
    compared: Sequence[str],
    preserved_cols: Sequence[str],
    how: str,
) -> DataFrame:
    existing_df = target_df.selectExpr(
        *key,
        *preserved_cols,
        "true AS _stored",
        *(f"{name} AS _stored_{name}" for name in compared),
    )
    return apply_rules(source_df).join(existing_df, list(key), how)


def _build_change_condition(compared: Sequence[str]) -> str:
    return (
        " OR ".join(f"{name} IS DISTINCT FROM _stored_{name}" for name in compared)
        or "false"
    )


def _with_merge_action(
    joined_df: DataFrame, compared: Sequence[str], update_condition: str
) -> DataFrame:
    action_expr = f"""
        CASE WHEN {RULE} IS NOT NULL THEN '{REJECTED}'
             WHEN _stored IS NULL THEN '{INSERTED}'
             WHEN {update_condition} THEN '{UPDATED}'
             ELSE '{UNCHANGED}' END
    """
    return joined_df.withColumn(ACTION_COLUMN, F.expr(action_expr)).drop(
        "_stored", *(f"_stored_{name}" for name in compared)
    )
