"""Fulfilment reports on order processing and shipment delivery times."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.functions.dates import date_of_key, whole_minutes
from starforge.functions.text import canonical_label
from starforge.operators.ordered import with_previous
from starforge.plans.star import open_star
from starforge.runtime.scratch import materialize
from starforge.sources.labels import OPEN_ORDER_STATUSES, ORDER_STATUSES
from starforge.sources.polled import PolledSource
from starforge.sources.tables import ORDERS, POLLED_AT
from starforge.timeline import REPORT_DATE
from starforge.warehouse.schema import FACT_SHIPMENT


def carrier_lateness(spark: SparkSession, location: str) -> DataFrame:
    """Return lead times and late delivery metrics per carrier and shipping month."""
    lag_columns = ("days_to_ship", "days_to_deliver", "days_late")
    return (
        open_star(spark, location)
        .fact(FACT_SHIPMENT, "carrier_name", "shipped_date_key", *lag_columns)
        .filter("shipped_date_key IS NOT NULL")
        .groupBy("carrier_name", F.expr("int(shipped_date_key div 100) AS month_key"))
        .agg(
            F.expr("count(*) AS shipment_count"),
            F.expr("count(days_late) AS measured_count"),
            F.expr("count_if(days_late > 0) AS late_count"),
            F.expr(
                "try_divide(count_if(days_late > 0), count(days_late)) AS late_rate"
            ),
            F.expr("avg(days_to_ship) AS avg_days_to_ship"),
            F.expr("avg(days_to_deliver) AS avg_days_to_deliver"),
            F.expr("max(days_late) AS max_days_late"),
        )
    )


def shipments_in_transit_daily(
    spark: SparkSession, location: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Count end-of-day in-transit and overdue shipments per carrier through the report date.

    Each shipment emits +1 on its ship date and -1 on its delivery date. The deltas are aggregated
    by day before the running sum and date expansion, so shipments are never exploded per day.
    """
    shipments = open_star(spark, location).fact(
        FACT_SHIPMENT, "carrier_name", *FACT_SHIPMENT.dates
    )
    shipped, estimated, delivered = map(date_of_key, FACT_SHIPMENT.dates)
    intervals = shipments.select(
        "carrier_name",
        shipped.alias("starts"),
        F.date_add(estimated, 1).alias("overdue_from"),
        F.least(delivered, F.date_add(F.lit(report_date), 1)).alias("ends"),
    ).filter("starts < ends")
    deltas = intervals.withColumn(
        "late", F.expr("IF(overdue_from < ends, 1, 0)")
    ).selectExpr(
        "carrier_name",
        """stack(3,
            starts, 1, 0,
            IF(late = 1, greatest(starts, overdue_from), starts), 0, late,
            ends, -1, -late
        ) AS (day, leaving, slipping)""",
    )
    carrier_window = Window.partitionBy("carrier_name").orderBy("day")
    totals = deltas.groupBy("carrier_name", "day").agg(
        F.sum(F.sum("leaving")).over(carrier_window).alias("in_transit"),
        F.sum(F.sum("slipping")).over(carrier_window).alias("overdue"),
        F.lead("day").over(carrier_window).alias("next_step"),
    )
    dates = "explode(sequence(day, date_sub(next_step, 1))) AS full_date"
    return totals.filter("in_transit > 0").selectExpr(
        "carrier_name", dates, "in_transit", "overdue"
    )


def order_status_durations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return time in status per order status transition, flagging transitions from a final status.

    The exact median uses a histogram of durations in minutes, bounded in size by the time span.
    """
    status = canonical_label("status", ORDER_STATUSES).alias("status")
    states = (
        PolledSource(spark, source_dir).states(ORDERS).select("id", POLLED_AT, status)
    )
    polls = with_previous(states.dropna().distinct(), ORDERS.key, POLLED_AT, ["status"])
    changes = materialize(
        polls.filter("status IS DISTINCT FROM previous.status").drop("previous")
    )
    duration_counts = (
        with_previous(changes, ORDERS.key, POLLED_AT, ["status", POLLED_AT])
        .filter("previous IS NOT NULL")
        .groupBy(
            F.expr("previous.status AS from_status"),
            F.expr("status AS to_status"),
            whole_minutes(f"previous.{POLLED_AT}", POLLED_AT).alias("minutes"),
        )
        .count()
    )
    return duration_counts.groupBy("from_status", "to_status").agg(
        F.expr("sum(count) AS transitions"),
        F.expr("percentile(minutes, 0.5, count) AS median_minutes"),
        F.expr("max(minutes) AS max_minutes"),
        (~F.col("from_status").isin(*OPEN_ORDER_STATUSES)).alias("after_final"),
    )
