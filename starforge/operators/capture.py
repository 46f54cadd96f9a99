"""Query-based change data capture (CDC) for sources without a change log.

These scans capture new ids, known open records, recent timestamps and changed fingerprints. They
miss deletes, updates to closed records, and late-arriving ids below the watermark.
"""

from datetime import datetime, timedelta
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions.dates import timestamp_ntz_literal
from starforge.operators.ordered import integer_slices, with_preceding_totals

Mark = TypeVar("Mark", int, datetime)


def filter_above_watermark(df: DataFrame, watermark: int | None) -> DataFrame:
    """Return rows whose id exceeds the watermark.

    With no watermark, return all rows, since ids may be zero or negative.
    """
    return df if watermark is None else df.filter(f"id > {watermark}")


def select_lowest_ids(df: DataFrame, batch_size: int) -> DataFrame:
    """Return the `batch_size` lowest distinct ids, for processing a backlog in order."""
    return df.select("id").distinct().orderBy("id").limit(batch_size)


def filter_since_watermark(
    df: DataFrame, timestamp_col: str, watermark: datetime | None, lookback: timedelta
) -> DataFrame:
    """Return rows with a timestamp at or after `watermark - lookback`.

    With no watermark, return all rows, including those with a null timestamp.
    """
    if watermark is None:
        return df
    return df.filter(
        F.col(timestamp_col) >= timestamp_ntz_literal(watermark) - F.lit(lookback)
    )


def detect_changed_rows(df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return rows whose `fingerprint` differs from that stored for their id, with `change_type`."""
    return (
        df.join(stored_df.selectExpr("id", "fingerprint AS _stored"), "id", "left")
        .filter("fingerprint IS DISTINCT FROM _stored")
        .withColumn("change_type", F.expr("IF(_stored IS NULL, 'new', 'changed')"))
        .drop("_stored")
    )


def advance(watermark: Mark | None, batch_max: Mark | None) -> Mark | None:
    """Return the next watermark. It never decreases, and an empty batch leaves it unchanged."""
    return max(
        (value for value in (watermark, batch_max) if value is not None), default=None
    )


def summarize_backlog(df: DataFrame, watermark: int | None) -> DataFrame:
    """Return one row with the watermark, pending id count and highest pending id (0 if none)."""
    return filter_above_watermark(df, watermark).agg(
        F.lit(watermark).cast("bigint").alias("watermark"),
        F.expr("count(DISTINCT id) AS pending_rows"),
        F.expr("coalesce(max(id), 0) AS max_id"),
    )


def plan_backlog_batches(ids: DataFrame, group_col: str, batch_size: int) -> DataFrame:
    """Split each group's ids, in ascending order, into batches of at most `batch_size`.

    All batches are computed at once from each id's rank rather than iteratively.
    """
    ranked = with_preceding_totals(
        ids.select(group_col, "id").distinct(),
        [group_col],
        "id",
        integer_slices("id"),
        {"place": "1"},
    )
    batches = ranked.groupBy(
        group_col, F.expr(f"int(place div {batch_size} + 1) AS run_no")
    ).agg(
        F.expr("count(*) AS row_count"),
        F.expr("min(id) AS first_id"),
        F.expr("max(id) AS watermark"),
    )
    descending = batches.withColumn("countdown", F.expr("-bigint(run_no)"))
    return with_preceding_totals(
        descending,
        [group_col],
        "countdown",
        integer_slices("countdown")[1:],
        {"rows_left": "row_count"},
    ).drop("countdown")
