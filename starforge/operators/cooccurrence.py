"""Exact co-occurrence counts for item pairs that meet a minimum support (`min_baskets`).

Pair generation is quadratic in basket size, so only small baskets are fully enumerated. Large ones
yield only the candidates that the threshold cannot prune, and are then probed for exact counts.

* Items below the minimum support cannot be in a frequent pair and are dropped first.
* A frequent pair in no small basket shares at least `min_baskets` large ones. Two of those remain
  after dropping each item's `min_baskets - 2` largest (prefix filtering; Chaudhuri et al., 2006).
  Basket pairs are therefore used as the join key, since few items have one in common.
* If an item's large baskets form more pairs than they have items, it is joined directly to those
  items instead.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.operators.joins import lookup
from starforge.operators.ordered import with_preceding_totals
from starforge.runtime.frames import union_all
from starforge.runtime.scratch import materialize
from starforge.runtime.session import shuffle_partitions

_PAIR_COLUMNS = ["item_a", "item_b"]


def find_frequent_pairs(
    memberships: DataFrame, min_baskets: int, block_size: int = 64
) -> DataFrame:
    """Return pairs `item_a < item_b` whose count of shared `baskets` is at least `min_baskets`.

    `memberships` holds distinct (`basket`, `item`) rows. Baskets with more than `block_size` items
    are treated as large, which affects the query plan but not the result.
    """
    frequent_items = (
        memberships.groupBy("item")
        .count()
        .filter(f"count >= {min_baskets}")
        .drop("count")
    )
    memberships = materialize(
        _with_group_size(lookup(memberships, frequent_items, "item", "inner"), "basket")
    )
    large_baskets = memberships.filter(f"size > {block_size}")
    candidates = [
        _generate_pairs(
            memberships.filter(f"size <= {block_size}"), block_size
        ).selectExpr(*_PAIR_COLUMNS, "1 AS small"),
        find_large_basket_candidates(large_baskets, min_baskets, block_size),
    ]
    pairs = materialize(
        union_all(candidates)
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.expr("count(small) AS baskets"))
    )
    grouped = pairs.unionByName(
        _find_shared_large_baskets(pairs, large_baskets, min_baskets)
    ).groupBy(*_PAIR_COLUMNS)
    return grouped.agg(F.expr("sum(baskets) AS baskets")).filter(
        f"baskets >= {min_baskets}"
    )


def find_large_basket_candidates(
    large_baskets: DataFrame, min_baskets: int, block_size: int
) -> DataFrame:
    """Return a superset of the item pairs that share at least `min_baskets` large baskets.

    Each input row must include its basket's `size`.
    """
    slices = ["-size", "pmod(xxhash64(basket), 1024)"]
    ranked = with_preceding_totals(
        large_baskets, ["item"], "basket", slices, {"larger": "1"}
    )
    prefix = materialize(ranked.filter(f"larger >= {min_baskets - 2}"))
    is_probed = f"larger >= {min_baskets - 1}"
    pair_key_cost = "count(*) * (count(*) - 1D) / 2"
    direct_cost = f"sum(IF({is_probed}, size, 0))"
    use_pair_keys = f"{min_baskets} > 1 AND {pair_key_cost} <= {direct_cost}"
    prefix = lookup(
        prefix, prefix.groupBy("item").agg(F.expr(f"{use_pair_keys} AS keyed")), "item"
    )

    inverted_index = prefix.filter("keyed").selectExpr(
        "item AS basket", "basket AS item"
    )
    pair_keys = _generate_pairs(
        _with_group_size(inverted_index, "basket"), block_size
    ).selectExpr("struct(item_a, item_b) AS basket", "basket AS item")
    keyed_pairs = _generate_pairs(
        materialize(_with_group_size(materialize(pair_keys), "basket")), block_size
    )
    other_items = large_baskets.selectExpr("basket", "item AS other")
    direct_pairs = lookup(
        prefix.filter(f"NOT keyed AND {is_probed}"), other_items, "basket", "inner"
    )
    return keyed_pairs.select(*_PAIR_COLUMNS).union(
        direct_pairs.filter("item != other").selectExpr(
            "least(item, other)", "greatest(item, other)"
        )
    )


def _with_group_size(df: DataFrame, group_col: str) -> DataFrame:
    """Add each row's group `size` and drop single-row groups."""
    sizes = df.groupBy(group_col).agg(F.expr("count(*) AS size")).filter("size > 1")
    return lookup(df, sizes, group_col, "inner")


def _generate_pairs(memberships: DataFrame, block_size: int) -> DataFrame:
    """Generate each basket's item pairs with a tiled self-join.

    Each tile pairs two blocks of about `block_size` items within one task.
    """
    join_keys = ["basket", "block_a", "block_b"]
    num_partitions = shuffle_partitions(memberships.sparkSession)
    blocked = memberships.withColumn("blocks", F.expr(f"ceil(size / {block_size})"))

    def build_join_side(side: str, other_side: str) -> DataFrame:
        return blocked.selectExpr(
            "basket",
            f"item AS item_{side}",
            f"pmod(xxhash64(item), blocks) AS block_{side}",
            f"explode(sequence(0, blocks - 1)) AS block_{other_side}",
        ).repartition(num_partitions, *join_keys)

    return (
        build_join_side("a", "b")
        .join(build_join_side("b", "a"), join_keys)
        .filter("item_a < item_b")
    )


def _find_shared_large_baskets(
    pairs: DataFrame, large_baskets: DataFrame, min_baskets: int
) -> DataFrame:
    """Return one row per pair and shared large basket, probing from the less frequent item."""
    counts = large_baskets.groupBy("item").count()
    for side in "ab":
        pairs = lookup(
            pairs, counts.toDF(f"item_{side}", f"in_{side}"), f"item_{side}", "inner"
        )
    candidates = pairs.filter(
        f"baskets + least(in_a, in_b) >= {min_baskets}"
    ).selectExpr(*_PAIR_COLUMNS, "IF(in_a <= in_b, item_a, item_b) AS item")
    memberships = large_baskets.select("basket", "item")
    probes = lookup(candidates, memberships, "item", "inner").withColumn(
        "item", F.expr("IF(item = item_a, item_b, item_a)")
    )
    shared = lookup(probes, memberships, ["basket", "item"], "inner")
    return shared.selectExpr(*_PAIR_COLUMNS, "1L AS baskets")
