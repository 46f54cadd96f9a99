"""Revenue reports by period, geography, category and tag."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.functions.dates import month_key
from starforge.functions.money import MONEY_TOTAL_TYPE, money_total
from starforge.plans.star import DerivedStar, open_star
from starforge.runtime.scratch import land
from starforge.sources.polled import PolledSource
from starforge.sources.tables import PRODUCTS
from starforge.warehouse.schema import BRIDGE_PRODUCT_TAG, DIM_TAG

# 52 weeks, so year-over-year comparisons fall on the same weekday.
_DAYS_TO_PRIOR_YEAR = 364


def net_revenue_by_month_category(spark: SparkSession, location: str) -> DataFrame:
    """Return orders, units and revenue per month and top-level category at the time of sale."""
    sales = open_star(spark, location).sales(
        "day",
        "category_level1",
        "order_id",
        "quantity",
        "subtotal",
        "allocated_discount",
    )
    return sales.groupBy(month_key("day").alias("month_key"), "category_level1").agg(
        F.expr("count(DISTINCT order_id) AS order_count"),
        F.expr("sum(quantity) AS units"),
        money_total("sum(subtotal)", "gross_revenue"),
        money_total("sum(allocated_discount)", "discount"),
        money_total("sum(net)", "net_revenue"),
    )


def revenue_by_tag(spark: SparkSession, location: str) -> DataFrame:
    """Return revenue per tag, in full and split evenly across a sale's tags (`shared_revenue`).

    Sales are aggregated per product version before joining the bridge table to avoid fan-out.
    """
    star = open_star(spark, location)
    version_key = ["product_id", "effective_from"]
    version_sales = (
        star.sales(*version_key)
        .groupBy(*version_key)
        .agg(F.expr("count(*) AS line_count"), F.expr("sum(net) AS net"))
    )
    per_tag = (
        star.fact(BRIDGE_PRODUCT_TAG, *version_key, "tag_id")
        .withColumn("tag_count", F.count("*").over(Window.partitionBy(*version_key)))
        .join(version_sales, version_key)
        .groupBy("tag_id")
        .agg(
            F.expr("sum(line_count) AS line_count"),
            F.expr("count(DISTINCT product_id) AS product_count"),
            money_total("sum(net)", "net_revenue"),
            F.expr("sum(double(net) / tag_count) AS shared_revenue"),
        )
    )
    tags = star.dimension(DIM_TAG).select("tag_id", "name")
    return tags.join(per_tag, "tag_id", "left").fillna(0)


def geography_revenue_rollup(spark: SparkSession, location: str) -> DataFrame:
    """Roll up orders, distinct customers and revenue by city, state, country and grand total.

    Each order has a single destination, so order counts are additive across cities.
    """
    geo_columns = ["country", "state", "city"]
    sales = open_star(spark, location).sales(*geo_columns, "user_id", "order_id")
    per_customer = sales.groupBy(*geo_columns, "user_id").agg(
        F.expr("count(DISTINCT order_id) AS orders"), F.expr("sum(net) AS net")
    )
    level_expr = (
        "elt(bit_count(grouping_id()) + 1, 'city', 'state', 'country', 'total')"
    )
    rollup = per_customer.rollup(*geo_columns).agg(
        F.expr(f"{level_expr} AS geo_level"),
        F.expr("sum(orders) AS order_count"),
        F.expr("count(DISTINCT user_id) AS customer_count"),
        money_total("sum(net)", "net_revenue"),
    )
    return rollup.select(
        "geo_level", *geo_columns, "order_count", "customer_count", "net_revenue"
    )


def daily_revenue_trend(spark: SparkSession, location: str) -> DataFrame:
    """Return daily revenue per country with rolling 7-day, year-to-date and prior-year metrics.

    Windows run over daily aggregates, so partition size is bounded by the number of days.
    """
    sales = open_star(spark, location).sales("country", "day")
    daily = land(
        sales.groupBy("country", F.expr("day AS full_date")).agg(
            F.expr("sum(net) AS net")
        ),
        first=F.min("full_date"),
        last=F.max("full_date"),
    )
    date_bounds = [
        F.lit(daily.figures[bound]).cast("date") for bound in ("first", "last")
    ]
    countries = daily.rows.select("country").distinct()
    gap_filled = (
        countries.withColumn("full_date", F.explode(F.sequence(*date_bounds)))
        .join(daily.rows, ["country", "full_date"], "left")
        .select("country", "full_date", money_total("net", "net_revenue"))
    )
    window = Window.partitionBy("country").orderBy("full_date")
    ytd_window = Window.partitionBy("country", F.year("full_date")).orderBy("full_date")
    return gap_filled.withColumns(
        {
            "revenue_7d": F.sum("net_revenue")
            .over(window.rowsBetween(-6, 0))
            .cast(MONEY_TOTAL_TYPE),
            "revenue_ytd": F.sum("net_revenue").over(ytd_window).cast(MONEY_TOTAL_TYPE),
            "revenue_prior_year": F.lag("net_revenue", _DAYS_TO_PRIOR_YEAR).over(
                window
            ),
        }
    )


def category_subtree_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return direct and subtree revenue per category, using current category assignments."""
    source = PolledSource(spark, source_dir)
    star = DerivedStar(source)
    per_product = (
        star.sales("product_id").groupBy("product_id").agg(F.expr("sum(net) AS net"))
    )
    product_categories = source.current(PRODUCTS).selectExpr(
        "id AS product_id", "category_id"
    )
    per_category = (
        per_product.join(product_categories, "product_id")
        .groupBy("category_id")
        .agg(F.expr("sum(net) AS net"), F.expr("count(*) AS products"))
    )
    self_filter = "FILTER (WHERE member_id = category_id)"
    return (
        star.transform.tree()
        .join(per_category, "category_id", "left")
        .withColumnRenamed("category_id", "member_id")
        .withColumn("category_id", F.explode("path_ids"))
        .groupBy("category_id")
        .agg(
            F.expr(f"max(size(path_ids)) {self_filter} AS depth"),
            F.expr("count(*) AS subtree_categories"),
            money_total(f"sum(net) {self_filter}", "own_revenue"),
            money_total("sum(net)", "subtree_revenue"),
            F.expr("coalesce(sum(products), 0) AS products_sold"),
        )
    )
