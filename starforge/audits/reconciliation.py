"""Reconcile monetary totals between the source and the warehouse, and across fact tables.

Each fact is aggregated per order before joining to avoid join fan-out.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.dates import month_key
from starforge.functions.money import money_total
from starforge.operators.validation import RULE
from starforge.plans.star import DerivedStar, open_star
from starforge.runtime.frames import union_all
from starforge.sources.polled import PolledSource
from starforge.warehouse.schema import (
    FACT_ORDER_COUPON,
    FACT_PAYMENT,
    FACT_RETURN,
    FACT_SALES,
)


def sales_load_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize sales lines by order month (0 if unknown) and outcome: loaded or rejecting rule."""
    lines = DerivedStar(PolledSource(spark, source_dir)).screened(FACT_SALES)
    month = F.coalesce(month_key("day"), F.lit(0)).alias("month_key")
    return lines.groupBy(month, F.expr(f"coalesce({RULE}, 'loaded') AS outcome")).agg(
        F.expr("count(*) AS line_count"),
        F.expr("count(DISTINCT order_id) AS order_count"),
        money_total("sum(subtotal)", "subtotal"),
    )


def coupon_discount_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    """Compare each discounted order's coupon total with the discounts allocated to its lines."""
    star = open_star(spark, location)
    coupons = star.fact(FACT_ORDER_COUPON, "order_id", "discount_applied")
    coupon_totals = coupons.groupBy("order_id").agg(
        F.expr("count(*) AS coupon_count"),
        money_total("sum(discount_applied)", "coupon_total"),
    )
    lines = star.fact(FACT_SALES, "order_id", "allocated_discount")
    allocated_totals = lines.groupBy("order_id").agg(
        F.expr("count(*) AS line_count"),
        money_total("sum(allocated_discount)", "allocated_total"),
        F.expr("any(allocated_discount != 0) AS discounted"),
    )
    verdict_sql = """
        CASE WHEN coupon_total = allocated_total THEN 'balanced'
             WHEN line_count = 0 THEN 'no_lines'
             ELSE 'mismatch' END AS verdict
    """
    return (
        coupon_totals.join(allocated_totals, "order_id", "full")
        .filter("coupon_count > 0 OR discounted")
        .drop("discounted")
        .fillna(0)
        .select(
            "*",
            money_total("coupon_total - allocated_total", "difference"),
            F.expr(verdict_sql),
        )
    )


def order_payment_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    """Return billed, paid and refunded totals per order. The balance excludes refunds."""
    sales_columns = [
        "order_item_id",
        "order_id",
        "order_status",
        "subtotal",
        "allocated_discount",
    ]
    lines, returns, payments = open_star(spark, location).facts(
        {
            FACT_SALES: sales_columns,
            FACT_RETURN: ["order_item_id", "return_status", "refund_amount"],
            FACT_PAYMENT: ["order_id", "payment_status", "amount"],
        }
    )
    refunds = (
        returns.filter("return_status = 'Refunded'")
        .groupBy("order_item_id")
        .agg(F.expr("sum(refund_amount) AS refund"))
    )
    billed_sql = (
        "sum(subtotal - allocated_discount) FILTER (WHERE order_status != 'Cancelled')"
    )
    verdict_sql = """
        CASE WHEN billed = paid THEN 'settled'
             WHEN billed > paid THEN 'underpaid'
             ELSE 'overpaid' END AS verdict
    """
    return (
        union_all([lines.join(refunds, "order_item_id", "left"), payments])
        .groupBy("order_id")
        .agg(
            money_total(billed_sql, "billed"),
            money_total(
                "sum(amount) FILTER (WHERE payment_status = 'Success')", "paid"
            ),
            F.expr("count_if(payment_status = 'Success') AS paid_attempts"),
            money_total("sum(refund)", "refunded"),
        )
        .select("*", money_total("billed - paid", "balance"), F.expr(verdict_sql))
    )
