"""Inventory reports. Stock levels are semi-additive: sum across products, never across days."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.cleaning.catalog import split_spans_by_month
from starforge.functions.dates import month_key
from starforge.functions.money import money_total
from starforge.operators.dedup import latest_per_key
from starforge.plans.star import open_star
from starforge.runtime.frames import union_all
from starforge.runtime.parallel import run_parallel


def monthly_closing_stock(spark: SparkSession, location: str) -> DataFrame:
    """Return closing stock and value per seller, from each product's last snapshot of the month."""
    spans = open_star(spark, location).stock_spans(
        "product_id", "seller_id", "stock_quantity", "current_price"
    )
    months = F.expr(
        "explode(sequence(trunc(day, 'month'), last_day, INTERVAL 1 MONTH))"
    )
    closing = latest_per_key(
        spans.withColumn("period", months), ["product_id", "period"], "day"
    )
    return closing.groupBy(month_key("period").alias("month_key"), "seller_id").agg(
        F.expr("count(*) AS product_count"),
        F.expr("count_if(stock_quantity = 0) AS out_of_stock"),
        F.expr("sum(stock_quantity) AS closing_units"),
        money_total("sum(stock_quantity * current_price)", "closing_value"),
    )


def stockout_spells(spark: SparkSession, location: str) -> DataFrame:
    """Return each period of consecutive out-of-stock days and the next day's stock level.

    A product has at most one row per day, so window partitions are bounded by the number of days.
    """
    spans = open_star(spark, location).stock_spans("product_id", "stock_quantity")
    window = Window.partitionBy("product_id").orderBy("day")
    with_adjacent_spans = spans.withColumns(
        {
            "before": F.lag(F.struct("last_day", "stock_quantity")).over(window),
            "after": F.lead(F.struct("day", "stock_quantity")).over(window),
        }
    )
    continues_stockout = (
        "before.stock_quantity = 0 AND date_add(before.last_day, 1) = day"
    )
    next_day_stock = "IF(after.day = date_add(last_day, 1), after.stock_quantity, NULL)"
    return (
        with_adjacent_spans.filter("stock_quantity = 0")
        .withColumn(
            "first_day",
            F.max(F.expr(f"IF({continues_stockout}, NULL, day)")).over(window),
        )
        .groupBy("product_id", "first_day")
        .agg(
            F.expr("max(last_day) AS last_day"),
            F.expr("datediff(max(last_day), first_day) + 1 AS day_count"),
            F.expr(f"max_by({next_day_stock}, day) AS restocked_to"),
        )
    )


def inventory_turnover(spark: SparkSession, location: str) -> DataFrame:
    """Compare each product's monthly average stock with its sales on days with a stock snapshot.

    `turnover` is units sold divided by average stock; `days_of_cover` is how long that stock would
    last. The two facts are unioned instead of joined to avoid fan-out. Stock is kept as spans
    weighted by duration and sales are aggregated by day, so window partitions are bounded by the
    number of days.
    """
    star = open_star(spark, location)
    spans, sales = run_parallel(
        spark,
        lambda: split_spans_by_month(star.stock_spans("product_id", "stock_quantity")),
        lambda: star.sales("product_id", "day", "quantity"),
    )
    daily_sales = sales.groupBy("product_id", "day").agg(
        F.expr("sum(quantity) AS units")
    )
    coverage_end = F.max("last_day").over(
        Window.partitionBy("product_id").orderBy("day")
    )
    return (
        union_all([spans, daily_sales])
        .withColumn("read_until", coverage_end)
        .filter("day <= read_until")
        .withColumn("days", F.expr("datediff(last_day, day) + 1"))
        .groupBy(month_key("day").alias("month_key"), "product_id")
        .agg(
            F.expr("sum(days) AS stock_days"),
            F.expr("sum(double(stock_quantity) * days) / sum(days) AS avg_stock"),
            F.expr("coalesce(sum(units), 0) AS units_sold"),
        )
        .selectExpr(
            "*",
            "try_divide(units_sold, avg_stock) AS turnover",
            "IF(units_sold > 0, avg_stock * stock_days / units_sold, NULL) AS days_of_cover",
        )
    )
