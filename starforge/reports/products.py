"""Product reports: best sellers, price changes, market basket analysis, refunds and ratings."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.functions.money import money_total
from starforge.operators.cooccurrence import find_frequent_pairs
from starforge.operators.joins import lookup, lookup_current
from starforge.plans.star import open_star
from starforge.runtime.parallel import run_parallel
from starforge.runtime.scratch import materialize
from starforge.warehouse.schema import DIM_PRODUCT, FACT_RETURN, FACT_REVIEW


def top_products_per_category(
    spark: SparkSession, location: str, top: int = 10
) -> DataFrame:
    """Return the top products by net revenue per quarter and current top-level category.

    Each row also includes the category's total revenue for the quarter.
    """
    star = open_star(spark, location)
    group_keys = ["quarter_key", "category_level1"]
    product_columns = ["product_id", "name", "units", "net_revenue"]
    sales, versions = run_parallel(
        spark,
        lambda: star.sales("product_id", "day", "quantity"),
        lambda: star.dimension(DIM_PRODUCT),
    )
    quarterly = sales.groupBy(
        F.expr("year(day) * 10 + quarter(day) AS quarter_key"), "product_id"
    ).agg(F.expr("sum(quantity) AS units"), money_total("sum(net)", "net_revenue"))
    enriched = lookup_current(quarterly, versions, "product_id")
    products = materialize(enriched.select(*group_keys, *product_columns))
    totals = products.groupBy(*group_keys).agg(
        money_total("sum(net_revenue)", "category_revenue")
    )
    # Spark also applies the rank limit before the shuffle, so large categories shuffle few rows.
    rank_window = Window.partitionBy(*group_keys).orderBy(
        F.desc("net_revenue"), "product_id"
    )
    return (
        products.withColumn("sales_rank", F.row_number().over(rank_window))
        .filter(f"sales_rank <= {top}")
        .join(totals, group_keys)
        .select(*group_keys, "sales_rank", *product_columns, "category_revenue")
    )


def price_change_impact(
    spark: SparkSession, location: str, window_days: int = 14
) -> DataFrame:
    """Compare units and revenue in the `window_days` before and after each product price change.

    The day of the change belongs to the after period.
    """
    star = open_star(spark, location)
    version_window = Window.partitionBy("product_id").orderBy("effective_from")
    price_changes = (
        star.dimension(DIM_PRODUCT)
        .withColumn("old_price", F.lag("current_price").over(version_window))
        .filter("old_price != current_price")
        .selectExpr(
            "product_id",
            "effective_from AS changed_on",
            "old_price",
            "current_price AS new_price",
        )
    )
    daily_sales = (
        star.sales("product_id", "day", "quantity")
        .groupBy("product_id", "day")
        .agg(F.expr("sum(quantity) AS units"), F.expr("sum(net) AS net"))
    )
    date_range = f"sequence(changed_on - {window_days}, changed_on + {window_days - 1})"
    before = "FILTER (WHERE day < changed_on)"
    after = "FILTER (WHERE day >= changed_on)"
    return (
        price_changes.withColumn("day", F.expr(f"explode({date_range})"))
        .join(daily_sales, ["product_id", "day"], "left")
        .groupBy(*price_changes.columns)
        .agg(
            F.expr(f"coalesce(sum(units) {before}, 0) AS units_before"),
            F.expr(f"coalesce(sum(units) {after}, 0) AS units_after"),
            money_total(f"sum(net) {before}", "net_before"),
            money_total(f"sum(net) {after}", "net_after"),
        )
    )


def products_bought_together(
    spark: SparkSession, location: str, min_orders: int = 3
) -> DataFrame:
    """Return product pairs that co-occur in at least `min_orders` orders, with their lift."""
    sales = open_star(spark, location).sales("order_id", "product_id")
    items = materialize(
        sales.selectExpr("order_id AS basket", "product_id AS item").distinct()
    )
    item_counts = items.groupBy("item").count()
    pairs = find_frequent_pairs(items, min_orders)
    for side in "ab":
        pairs = lookup(
            pairs, item_counts.toDF(f"item_{side}", f"orders_{side}"), f"item_{side}"
        )
    total_orders = items.agg(F.count_distinct("basket")).scalar()
    return pairs.withColumn("all_orders", total_orders).selectExpr(
        "item_a AS product_a",
        "item_b AS product_b",
        "baskets AS pair_orders",
        "orders_a",
        "orders_b",
        "double(baskets) * all_orders / (double(orders_a) * orders_b) AS lift",
    )


def product_refunds_and_ratings(spark: SparkSession, location: str) -> DataFrame:
    """Summarize sales, returns and ratings per product, aggregating each fact before the join."""
    star = open_star(spark, location)
    sales = star.sales("product_id", "quantity")
    returns = star.fact(FACT_RETURN, "product_id", "return_status", "refund_amount")
    reviews = star.fact(FACT_REVIEW, "product_id", "rating")
    summaries = [
        sales.groupBy("product_id").agg(
            F.expr("sum(quantity) AS units"), money_total("sum(net)", "net_revenue")
        ),
        returns.groupBy("product_id").agg(
            F.expr("count(*) AS return_count"),
            money_total(
                "sum(refund_amount) FILTER (WHERE return_status = 'Refunded')",
                "refunded",
            ),
        ),
        reviews.groupBy("product_id").agg(
            F.expr("count(*) AS review_count"), F.expr("avg(rating) AS avg_rating")
        ),
    ]
    products = (
        star.dimension(DIM_PRODUCT).filter("is_current").select("product_id", "name")
    )
    for summary in summaries:
        products = products.join(summary, "product_id", "left")
    zero_fill_columns = [
        "units",
        "net_revenue",
        "return_count",
        "refunded",
        "review_count",
    ]
    refund_share = F.expr(
        "IF(net_revenue > 0, double(refunded) / double(net_revenue), NULL)"
    )
    return products.fillna(0, zero_fill_columns).withColumn(
        "refund_share", refund_share
    )
