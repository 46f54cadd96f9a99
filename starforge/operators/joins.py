"""Many-to-one joins that handle skewed join keys.

No broadcast hints are used. Spark broadcasts a side whose runtime size is small enough, and
otherwise shuffles both sides and splits the skewed partitions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup(
    df: DataFrame, parents: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df` to the `parents` lookup table on columns with matching names."""
    join_key = [on] if isinstance(on, str) else list(on)
    return allow_skew_split(
        df.join(allow_skew_split(parents, join_key), join_key, how), join_key
    )


def lookup_range(
    df: DataFrame, intervals_df: DataFrame, on: str, condition: str
) -> DataFrame:
    """Left-join rows to intervals that have the same join key and satisfy a SQL `condition`.

    The key makes this an equi-join, so each row is compared only with the intervals for its key.
    """
    lookup_df = allow_skew_split(intervals_df, [on]).withColumnRenamed(
        on, "_span_owner"
    )
    joined_df = df.join(
        lookup_df, F.expr(f"{on} = _span_owner AND ({condition})"), "left"
    )
    return allow_skew_split(joined_df.drop("_span_owner"), [on])


def lookup_version(
    df: DataFrame, versions_df: DataFrame, on: str, as_of_date: str
) -> DataFrame:
    """Point-in-time join: attach the dimension version in effect on each row's `as_of_date`."""
    return lookup_range(
        df, versions_df, on, f"{as_of_date} BETWEEN effective_from AND effective_to"
    )


def lookup_current(df: DataFrame, versions_df: DataFrame, on: str) -> DataFrame:
    """Join each row to the current dimension version, regardless of the row's date."""
    return lookup(df, versions_df.filter("is_current").drop("is_current"), on)


def priority_union(
    preferred_df: DataFrame, fallback_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Union `preferred_df` with the `fallback_df` rows whose key it does not contain."""
    unmatched_df = fallback_df.join(preferred_df.select(*key), list(key), "left_anti")
    return preferred_df.unionByName(unmatched_df, allowMissingColumns=True)


def allow_skew_split(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the same rows with any partitioning by `key` hidden from the planner.

    Adaptive query execution splits a skewed partition only if both join inputs come directly from
    a shuffle and nothing downstream relies on the join's partitioning. A lookup table just
    aggregated by the join key violates the first condition; a later step on that key, the second.
    """
    return df.withColumns({name: F.expr(f"greatest({name}, {name})") for name in key})
