"""Date key and duration expressions, all independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a TIMESTAMP_NTZ literal; `F.lit` would produce a time-zone-aware timestamp."""
    return F.expr(f"TIMESTAMP_NTZ '{timestamp.isoformat(' ')}'")


def date_key(date_col: str) -> Column:
    """Convert a date or timestamp column to a yyyymmdd integer key."""
    return F.expr(
        f"year({date_col}) * 10000 + month({date_col}) * 100 + day({date_col})"
    )


def month_key(date_col: str) -> Column:
    """Convert a date or timestamp column to a yyyymm integer key."""
    return F.expr(f"year({date_col}) * 100 + month({date_col})")


def date_of_key(key: str) -> Column:
    """Convert a yyyymmdd integer key column to a date."""
    return F.expr(f"make_date({key} div 10000, {key} div 100 % 100, {key} % 100)")


def whole_seconds(start: str, end: str) -> Column:
    """Return the whole seconds elapsed between the `start` and `end` timestamp columns."""
    return F.expr(f"({end} - {start}) div INTERVAL 1 SECOND")


def whole_minutes(start: str, end: str) -> Column:
    """Return the whole minutes elapsed between the `start` and `end` timestamp columns."""
    return F.expr(f"({end} - {start}) div INTERVAL 1 MINUTE")
