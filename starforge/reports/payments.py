"""Payment and coupon performance reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.dates import month_key
from starforge.functions.money import money_total
from starforge.operators.joins import lookup
from starforge.plans.star import open_star
from starforge.runtime.scratch import materialize
from starforge.warehouse.schema import DIM_COUPON, FACT_ORDER_COUPON, FACT_PAYMENT


def payment_success_by_method(spark: SparkSession, location: str) -> DataFrame:
    """Summarize payment attempts by outcome per month and payment method.

    A failed attempt counts as `recovered` if a later payment for the same order succeeded.
    """
    columns = (
        "payment_id",
        "order_id",
        "day",
        "payment_method",
        "payment_status",
        "amount",
    )
    attempts = materialize(open_star(spark, location).fact(FACT_PAYMENT, *columns))
    success = "payment_status = 'Success'"
    failure = "payment_status = 'Failed'"
    paid = (
        attempts.filter(success)
        .groupBy("order_id")
        .agg(F.expr("max(payment_id) AS last_paid"))
    )
    return (
        lookup(attempts, paid, "order_id")
        .groupBy(month_key("day").alias("month_key"), "payment_method")
        .agg(
            F.expr("count(*) AS attempts"),
            F.expr(f"count_if({success}) AS succeeded"),
            F.expr(f"count_if({failure}) AS failed"),
            F.expr("count_if(payment_status = 'Pending') AS pending"),
            F.expr(
                f"try_divide(count_if({success}), count_if({success} OR {failure})) AS success_rate"
            ),
            money_total(f"sum(amount) FILTER (WHERE {success})", "collected"),
            F.expr(f"count_if({failure} AND last_paid > payment_id) AS recovered"),
        )
    )


def coupon_performance(spark: SparkSession, location: str) -> DataFrame:
    """Return usage, customer count, total discount and order revenue per coupon.

    Also counts redemptions outside the coupon's validity period.
    """
    star = open_star(spark, location)
    coupons = star.dimension(DIM_COUPON)
    redemptions = star.fact(
        FACT_ORDER_COUPON, "coupon_id", "order_id", "user_id", "day", "discount_applied"
    )
    order_revenue = (
        star.sales("order_id").groupBy("order_id").agg(F.expr("sum(net) AS net"))
    )
    coupon_metrics = (
        lookup(lookup(redemptions, order_revenue, "order_id"), coupons, "coupon_id")
        .groupBy("coupon_id")
        .agg(
            F.expr("count(*) AS use_count"),
            F.expr("count(DISTINCT user_id) AS customer_count"),
            money_total("sum(discount_applied)", "discount_total"),
            F.expr(
                "count_if(day < date(valid_from) OR day > date(valid_until)) AS outside_window"
            ),
            money_total("sum(net)", "net_revenue"),
        )
    )
    return (
        coupons.select("coupon_id", "code")
        .join(coupon_metrics, "coupon_id", "left")
        .fillna(0)
    )
