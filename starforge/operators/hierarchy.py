"""Flatten a parent-child hierarchy of any size and depth."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.operators.joins import lookup
from starforge.runtime.scratch import land

# Three self-joins per pass quadruple the path length.
_JOINS_PER_PASS = 3


def build_root_paths(
    nodes_df: DataFrame, key: str, parent_col: str, label_col: str
) -> DataFrame:
    """Return each root-to-node path as the arrays `path_ids` (keys) and `path` (labels).

    Upward traversal stops at a null parent, a missing parent or a cycle. Partial paths are
    concatenated, so the number of passes is logarithmic in the depth.
    """
    paths_df = nodes_df.selectExpr(
        key,
        f"array({key}) AS ids",
        f"array({label_col}) AS labels",
        f"nullif({parent_col}, {key}) AS next_id",
    )
    unfinished = True
    while unfinished:
        ancestor_paths_df = paths_df.toDF(
            "next_id", "ids_above", "labels_above", "next_above"
        )
        for _ in range(_JOINS_PER_PASS):
            paths_df = _extend(paths_df, ancestor_paths_df, key)
        materialized = land(paths_df, unfinished=F.count("next_id"))
        paths_df = materialized.rows
        unfinished = materialized.figures["unfinished"]
    return paths_df.selectExpr(
        key, "reverse(ids) AS path_ids", "reverse(labels) AS path"
    )


def _extend(paths_df: DataFrame, ancestor_paths_df: DataFrame, key: str) -> DataFrame:
    """Extend each path with the ancestor path that starts at its `next_id`.

    A path reaches no new nodes once it completes a cycle, so deduplication only truncates its end.
    """
    return (
        lookup(paths_df, ancestor_paths_df, "next_id")
        .withColumn("ids", F.expr("coalesce(array_union(ids, ids_above), ids)"))
        .selectExpr(
            key,
            "ids",
            "coalesce(slice(concat(labels, labels_above), 1, size(ids)), labels) AS labels",
            "CASE WHEN NOT array_contains(ids, next_above) THEN next_above END AS next_id",
        )
    )
