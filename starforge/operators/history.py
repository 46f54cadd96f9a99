"""Type 2 slowly changing dimensions.

A member's versions have inclusive date ranges that cover all dates without gaps or overlaps. The
first starts at `MIN_EFFECTIVE_DATE`, so facts that predate the initial load still match a version.
Versions have daily granularity: the first change of a day creates a version, and later changes that
day update it in place.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.functions.digests import row_fingerprint
from starforge.operators.joins import lookup, lookup_current, lookup_range
from starforge.operators.merge import (
    ACTION_COLUMN,
    INSERTED,
    REJECTED,
    UNCHANGED,
    UPDATED,
)
from starforge.operators.validation import RULE, VALIDATION_COLUMNS

# Sentinel dates for open-ended validity intervals.
MIN_EFFECTIVE_DATE = date(1900, 1, 1)
MAX_EFFECTIVE_DATE = date(9999, 12, 31)

VALIDITY_COLUMNS = ("effective_from", "effective_to", "is_current")


def build_scd2_versions(
    history_df: DataFrame, key: str, timestamp_col: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Build all SCD2 versions from the full history of each member's observed states.

    States are first aggregated to one row per member and day, which bounds each window partition
    by the number of days. They are compared by fingerprint, so unused tracked columns are never
    shuffled.
    """
    state_cols = [*tracked_cols, "fingerprint"]
    daily_df = (
        history_df.withColumn("fingerprint", row_fingerprint(*tracked_cols))
        .groupBy(key, F.expr(f"date({timestamp_col}) AS day"))
        .agg(
            F.expr("min(fingerprint) != max(fingerprint) AS varied"),
            *(
                F.expr(f"min_by({name}, {timestamp_col}) AS opening_{name}")
                for name in state_cols
            ),
            *(
                F.expr(f"max_by({name}, {timestamp_col}) AS closing_{name}")
                for name in state_cols
            ),
        )
    )
    prev_fingerprint = F.lag("closing_fingerprint").over(
        Window.partitionBy(key).orderBy("day")
    )
    starts_version = "IF(is_first, eve IS NULL, varied OR eve != opening_fingerprint)"
    next_start = F.lead("effective_from").over(
        Window.partitionBy(key).orderBy("effective_from")
    )
    return (
        daily_df.withColumn("eve", prev_fingerprint)
        .selectExpr("*", "explode(array(true, false)) AS is_first")
        .filter(starts_version)
        .withColumn(
            "effective_from", F.expr(f"IF(is_first, DATE '{MIN_EFFECTIVE_DATE}', day)")
        )
        .withColumn("successor", next_start)
        .selectExpr(
            key,
            *(
                f"IF(is_first, opening_{name}, closing_{name}) AS {name}"
                for name in tracked_cols
            ),
            "effective_from",
            f"coalesce(date_sub(successor, 1), DATE '{MAX_EFFECTIVE_DATE}') AS effective_to",
            "successor IS NULL AS is_current",
        )
    )


def with_version_at_event_time(
    events_df: DataFrame,
    history_df: DataFrame,
    key: str,
    timestamp_col: str,
    tracked_cols: Sequence[str],
) -> DataFrame:
    """Add the `effective_from` of the version that was current at each event's exact timestamp.

    This differs from a lookup by date on the day of a change: the previous version stays current
    until the change is observed. Events before a member's first observed state get null.
    """
    version_window = Window.partitionBy(key).orderBy("effective_from")
    fingerprints_df = history_df.select(
        key, timestamp_col, row_fingerprint(*tracked_cols).alias("_print")
    )
    versions_df = build_scd2_versions(
        fingerprints_df, key, timestamp_col, ["_print"]
    ).select(
        key, "effective_from", F.lag("_print").over(version_window).alias("_replaced")
    )
    candidate_start = F.expr(
        f"explode(array(DATE '{MIN_EFFECTIVE_DATE}', to_date({timestamp_col})))"
    )
    candidates_df = fingerprints_df.withColumn("effective_from", candidate_start)
    intervals_df = (
        lookup(candidates_df, versions_df, [key, "effective_from"], "inner")
        .filter("_print IS DISTINCT FROM _replaced")
        .groupBy(key, "effective_from")
        .agg(F.expr(f"min({timestamp_col}) AS _opened"))
        .withColumn("_closed", F.lead("_opened").over(version_window))
    )
    in_interval = (
        f"{timestamp_col} >= _opened AND ({timestamp_col} < _closed OR _closed IS NULL)"
    )
    return lookup_range(events_df, intervals_df, key, in_interval).drop(
        "_opened", "_closed"
    )


def merge_snapshot(
    validated_df: DataFrame,
    target_df: DataFrame,
    key: str,
    surrogate_key: str,
    tracked_cols: Sequence[str],
    run_date: date,
) -> DataFrame:
    """Return the change set that merges a snapshot (one row per member) into an SCD2 table.

    Inserted versions still need surrogate keys. A change dated before the current version's start
    fails the job, because that version would otherwise end before it begins.
    """
    tracked_struct = f"struct({', '.join(tracked_cols)})"
    run_date_sql = f"DATE '{run_date}'"
    max_date_sql = f"DATE '{MAX_EFFECTIVE_DATE}'"

    def build_version_sql(
        action: str, start: str, end: str = max_date_sql, state: str = tracked_struct
    ) -> str:
        surrogate_expr = "NULL" if action == INSERTED else "_number"
        return f"""named_struct(
            '{ACTION_COLUMN}', '{action}', '{surrogate_key}', bigint({surrogate_expr}), 'state', {state},
            'effective_from', {start}, 'effective_to', {end})"""

    changes_expr = f"""
        inline(CASE
            WHEN {RULE} IS NOT NULL THEN array({build_version_sql(REJECTED, run_date_sql)})
            WHEN _since IS NULL THEN array({build_version_sql(INSERTED, f"DATE '{MIN_EFFECTIVE_DATE}'")})
            WHEN _open = {tracked_struct} THEN array({build_version_sql(UNCHANGED, "_since")})
            WHEN _since = {run_date_sql} THEN array({build_version_sql(UPDATED, run_date_sql)})
            WHEN _since < {run_date_sql} THEN array(
                {build_version_sql(UPDATED, "_since", f"date_sub({run_date_sql}, 1)", "_open")},
                {build_version_sql(INSERTED, run_date_sql)})
            ELSE raise_error(concat('Run date {run_date} precedes the open version of ', {key}))
        END)
    """
    versions_df = target_df.selectExpr(
        key,
        "is_current",
        f"{surrogate_key} AS _number",
        "effective_from AS _since",
        f"{tracked_struct} AS _open",
    )
    return (
        lookup_current(validated_df, versions_df, key)
        .selectExpr(key, *VALIDATION_COLUMNS, changes_expr)
        .withColumn("is_current", F.expr(f"effective_to = {max_date_sql}"))
        .select(
            surrogate_key,
            key,
            "state.*",
            *VALIDITY_COLUMNS,
            ACTION_COLUMN,
            *VALIDATION_COLUMNS,
        )
    )
