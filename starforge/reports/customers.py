"""Customer and seller reports: cohorts, cart funnel, seller scorecards and identity resolution."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.dates import month_key
from starforge.functions.money import money_total
from starforge.functions.text import normalize_whitespace
from starforge.operators.components import connected_components
from starforge.operators.joins import lookup
from starforge.plans.star import open_star
from starforge.runtime.scratch import materialize
from starforge.sources.polled import PolledSource
from starforge.sources.tables import ADDRESSES, USERS
from starforge.warehouse import schema


def customer_cohort_retention(spark: SparkSession, location: str) -> DataFrame:
    """Compute retention as the share of each monthly registration cohort that buys each month."""
    star = open_star(spark, location)
    customers = star.dimension(schema.DIM_CUSTOMER).filter("registered_at IS NOT NULL")
    cohorts = customers.withColumn("cohort_key", month_key("registered_at"))
    cohort_sizes = cohorts.groupBy("cohort_key").agg(F.expr("count(*) AS cohort_size"))
    purchase_month = F.expr("trunc(day, 'month') AS bought")
    monthly_sales = (
        star.sales("user_id", "day")
        .groupBy("user_id", purchase_month)
        .agg(F.expr("sum(net) AS net"))
    )
    offset_expr = "(year(bought) - year(registered_at)) * 12 + month(bought) - month(registered_at)"
    return (
        monthly_sales.join(cohorts, "user_id")
        .withColumn("month_offset", F.expr(offset_expr))
        .filter("month_offset >= 0")
        .groupBy("cohort_key", "month_offset")
        .agg(
            F.expr("count(*) AS active_customers"),
            money_total("sum(net)", "net_revenue"),
        )
        .join(cohort_sizes, "cohort_key")
        .selectExpr(
            "cohort_key",
            "month_offset",
            "cohort_size",
            "active_customers",
            "net_revenue",
            "active_customers / cohort_size AS retention",
        )
    )


def cart_to_purchase_funnel(
    spark: SparkSession, location: str, within_days: int = 7
) -> DataFrame:
    """Count cart items added, ordered within `within_days` and delivered, by month and category.

    Sales are pre-aggregated into sets of order dates per customer and product, so the join to cart
    items does not fan out. The size of each set is bounded by the number of calendar days.
    """
    star = open_star(spark, location)
    join_keys = ["user_id", "product_id"]
    sales = star.sales(*join_keys, "day", "order_status")
    purchases = sales.groupBy(*join_keys).agg(
        F.expr("collect_set(day) AS ordered_on"),
        F.expr(
            "collect_set(day) FILTER (WHERE order_status = 'Delivered') AS delivered_on"
        ),
    )
    cart_items = star.fact(schema.FACT_CART_ITEM, *join_keys, "day", "category_level1")
    in_window_expr = f"bought -> datediff(bought, day) BETWEEN 0 AND {within_days}"
    return (
        lookup(cart_items, purchases, join_keys)
        .groupBy(month_key("day").alias("month_key"), "category_level1")
        .agg(
            F.expr("count(*) AS carted"),
            F.expr(f"count_if(exists(ordered_on, {in_window_expr})) AS ordered"),
            F.expr(f"count_if(exists(delivered_on, {in_window_expr})) AS delivered"),
        )
        .withColumn("conversion", F.expr("ordered / carted"))
    )


def seller_scorecard(spark: SparkSession, location: str) -> DataFrame:
    """Report orders, customers, revenue, cancellations, late deliveries and refunds per seller."""
    star = open_star(spark, location)
    order_keys = ["seller_id", "user_id", "order_id"]
    order_lines, shipments, returns = star.facts(
        {
            schema.FACT_SALES: [
                *order_keys,
                "order_status",
                "subtotal",
                "allocated_discount",
            ],
            schema.FACT_SHIPMENT: ["order_id", "days_late"],
            schema.FACT_RETURN: ["seller_id", "return_status", "refund_amount"],
        }
    )
    orders = order_lines.groupBy(
        *order_keys, F.expr("order_status != 'Cancelled' AS sold")
    ).agg(F.expr("sum(subtotal - allocated_discount) AS net"))
    late_orders = (
        shipments.filter("days_late > 0")
        .selectExpr("order_id", "true AS late")
        .distinct()
    )
    sales_metrics = (
        lookup(orders, late_orders, "order_id")
        .groupBy("seller_id")
        .agg(
            F.expr("count_if(sold) AS order_count"),
            F.expr("count(DISTINCT IF(sold, user_id, NULL)) AS customer_count"),
            money_total("sum(IF(sold, net, 0))", "net_revenue"),
            F.expr("count_if(NOT sold) AS cancelled_orders"),
            F.expr("count_if(sold AND late) AS late_orders"),
        )
    )
    refund_totals = (
        returns.filter("return_status = 'Refunded'")
        .groupBy("seller_id")
        .agg(money_total("sum(refund_amount)", "refunded"))
    )
    sellers = star.dimension(schema.DIM_SELLER).selectExpr("user_id AS seller_id")
    return (
        sellers.join(sales_metrics, "seller_id", "left")
        .join(refund_totals, "seller_id", "left")
        .fillna(0)
    )


def customer_identity_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster users linked by shared emails or addresses, using connected components."""
    source = PolledSource(spark, source_dir)
    users = source.current(USERS).withColumnRenamed("id", "node")
    addresses = source.current(ADDRESSES).withColumnRenamed("user_id", "node")

    def build_match_keys(df: DataFrame, *columns: str) -> DataFrame:
        key_parts = [F.lower(normalize_whitespace(name)) for name in columns]
        return df.select("node", F.array(*key_parts).alias("link"))

    nodes = users.select("node")
    email_keys = build_match_keys(users, "email").filter("contains(link[0], '@')")
    address_keys = build_match_keys(
        addresses, "address_line1", "postal_code", "country"
    )
    address_keys = lookup(
        address_keys.filter("NOT array_contains(link, '')"), nodes, "node", "inner"
    )
    clusters = connected_components(
        nodes, materialize(email_keys.unionByName(address_keys))
    )
    cluster_sizes = clusters.groupBy("component").agg(
        F.expr("count(*) AS cluster_size")
    )
    return lookup(clusters, cluster_sizes, "component").selectExpr(
        "node AS user_id", "component AS cluster_id", "cluster_size"
    )
