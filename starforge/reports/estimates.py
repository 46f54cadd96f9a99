"""Approximate aggregates that use fixed-size sketches to avoid a full shuffle."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.cleaning.transactions import select_product_sellers
from starforge.functions.dates import month_key, whole_seconds
from starforge.operators.joins import lookup
from starforge.sources.polled import PolledSource
from starforge.sources.tables import ORDER_ITEMS, ORDERS, PRODUCTS, SHIPMENTS
from starforge.warehouse.store import Warehouse
from starforge.warehouse.table import Table

ALL_MONTHS = 0

BUYER_SKETCHES = Table(
    "buyer_sketches",
    {
        "seller_id": "bigint",
        "month_key": "int",
        "line_count": "bigint",
        "sketch": "binary",
    },
    key=("seller_id", "month_key"),
)

# 2**13 HyperLogLog (HLL) registers give a standard error of about 1.2%.
_SKETCH_BITS = 13
# The relative rank error of a quantile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2000
# With this many counters, a count is overestimated by less than 0.025% of the total row count.
_MAX_ITEMS_TRACKED = 8000
# Partial sketches are first merged into this many groups, so no single task has to merge them all.
_MERGE_GROUPS = 256


def approx_distinct_buyers(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate distinct buyers per seller and month using stored HLL sketches.

    The monthly sketches are also merged into an all-time estimate with `month_key` 0.
    """
    source = PolledSource(spark, source_dir)
    order_lines = lookup(
        source.current(ORDER_ITEMS), _dated_orders(source), "order_id", "inner"
    )
    order_lines = lookup(
        order_lines,
        select_product_sellers(source.current(PRODUCTS)),
        "product_id",
        "inner",
    )
    sketches = order_lines.groupBy("seller_id", "month_key").agg(
        F.expr("count(*) AS line_count"),
        F.hll_sketch_agg("user_id", _SKETCH_BITS).alias("sketch"),
    )
    with Warehouse.at_or_temporary(spark, warehouse_dir).start() as run:
        run.replace(BUYER_SKETCHES, sketches)
    monthly_sketches = run.read(BUYER_SKETCHES)
    all_time_sketches = monthly_sketches.groupBy("seller_id").agg(
        F.expr(f"{ALL_MONTHS} AS month_key"),
        F.expr("sum(line_count) AS line_count"),
        F.expr("hll_union_agg(sketch) AS sketch"),
    )
    return monthly_sketches.unionByName(all_time_sketches).selectExpr(
        "seller_id", "month_key", "line_count", "hll_sketch_estimate(sketch) AS buyers"
    )


def approx_delivery_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate p50/p90/p99 order-to-delivery seconds by order month and overall (`month_key` 0)."""
    source = PolledSource(spark, source_dir)
    shipments = lookup(
        source.current(SHIPMENTS), _dated_orders(source), "order_id", "inner"
    )
    delivery_times = shipments.filter("actual_delivery_date >= order_date").select(
        "month_key",
        whole_seconds("order_date", "actual_delivery_date").alias("seconds"),
    )
    percentiles = delivery_times.rollup("month_key").agg(
        F.expr("count(*) AS shipment_count"),
        F.percentile_approx("seconds", [0.5, 0.9, 0.99], _PERCENTILE_ACCURACY).alias(
            "quantiles"
        ),
    )
    return percentiles.selectExpr(
        f"coalesce(month_key, {ALL_MONTHS}) AS month_key",
        "shipment_count",
        "quantiles[0] AS p50_seconds",
        "quantiles[1] AS p90_seconds",
        "quantiles[2] AS p99_seconds",
    )


def approx_hot_products(
    spark: SparkSession, source_dir: str, min_share: float = 0.0015
) -> DataFrame:
    """Find heavy-hitter products in a single pass.

    A product qualifies if its estimated share of all polled order lines is at least `min_share`.
    """
    order_lines = PolledSource(spark, source_dir).states(ORDER_ITEMS)
    partial_sketches = (
        order_lines.selectExpr(
            "product_id", f"spark_partition_id() % {_MERGE_GROUPS} AS merge_group"
        )
        .groupBy("merge_group")
        .agg(
            F.expr(
                f"approx_top_k_accumulate(product_id, {_MAX_ITEMS_TRACKED}) AS summary"
            ),
            F.expr("count(*) AS row_count"),
        )
    )
    # Unlike a global aggregate, grouping by a constant returns no rows for empty input.
    merged_sketch = partial_sketches.groupBy(F.lit(True)).agg(
        F.expr(f"approx_top_k_combine(summary, {_MAX_ITEMS_TRACKED}) AS summary"),
        F.expr("sum(row_count) AS total_rows"),
    )
    return (
        merged_sketch.selectExpr(
            f"inline(approx_top_k_estimate(summary, {_MAX_ITEMS_TRACKED}))",
            "total_rows",
        )
        .filter(f"count >= {min_share} * total_rows")
        .selectExpr("item AS product_id", "count AS estimated_rows", "total_rows")
    )


def _dated_orders(source: PolledSource) -> DataFrame:
    orders = source.current(ORDERS).filter("order_date IS NOT NULL")
    return orders.selectExpr("id AS order_id", "user_id", "order_date").withColumn(
        "month_key", month_key("order_date")
    )
