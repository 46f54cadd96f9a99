"""Top-down forecast of daily unit sales per product.

Per-product sales are too sparse to show weekly seasonality. Total shop demand is therefore forecast
first, from its recent level and weekday pattern, and then split by each product's recent share.
"""

from datetime import date
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.models import SCORE_DIGITS
from starforge.plans.star import open_star
from starforge.runtime.scratch import land, materialize

FORECAST_START = date(2026, 3, 4)

# The demand level is the mean over this many days. Seasonality and shares use the full history.
_LEVEL_DAYS = 28
# Product shares use exponentially decaying weights with a four-week half-life.
_DAILY_DECAY = 0.5 ** (1 / 28)


def demand_forecast(
    spark: SparkSession, location: str, start: date = FORECAST_START, days: int = 28
) -> DataFrame:
    """Return daily forecast and actual units from `start` for each product sold before then."""
    sales = open_star(spark, location).sales("product_id", "day", "quantity")
    daily_sales = sales.groupBy("product_id", "day").agg(
        F.expr("sum(quantity) AS units")
    )
    return forecast_units(materialize(daily_sales), start, days)


def forecast_units(daily_sales: DataFrame, start: date, days: int) -> DataFrame:
    """Forecast from `units` per product and `day`; rows from `start` on only supply the actuals."""
    with_age = daily_sales.withColumn(
        "age", F.expr(f"datediff(DATE '{start}', day) - 1")
    )
    history = with_age.filter("age >= 0").withColumn(
        "units", F.expr("greatest(units, 0)")
    )
    shop_units = _collect_daily_shop_units(history)
    shares = land(_shares(history, shop_units), total=F.sum("share"))
    units_per_share = [
        units / (shares.figures["total"] or 1)
        for units in _forecast_shop_units(shop_units, days)
    ]
    return (
        shares.rows.select(
            "*", F.posexplode(F.lit(units_per_share)).alias("ahead", "per_share")
        )
        .withColumn("day", F.date_add(F.lit(start), "ahead"))
        .join(
            daily_sales.filter(f"day >= DATE '{start}'"), ["product_id", "day"], "left"
        )
        .selectExpr(
            "product_id",
            "day AS full_date",
            f"round(share * per_share, {SCORE_DIGITS}) AS forecast_units",
            "coalesce(units, 0) AS actual_units",
        )
    )


def _collect_daily_shop_units(history: DataFrame) -> list[int]:
    """Collect total daily units, latest first, zero-padded to whole weeks.

    The size of the result on the driver is bounded by the date range.
    """
    units_by_age = dict(history.groupBy("age").sum("units").collect())
    num_weeks = max([_LEVEL_DAYS, *units_by_age]) // 7 + 1
    return [units_by_age.get(age, 0) for age in range(7 * num_weeks)]


def _forecast_shop_units(shop_units: list[int], days: int) -> list[float]:
    weekly_units = sum(shop_units[:_LEVEL_DAYS]) / _LEVEL_DAYS * 7
    oldest_first = shop_units[::-1]
    weekday_shares = [
        sum(oldest_first[day::7]) / (sum(shop_units) or 1) for day in range(7)
    ]
    return [weekly_units * weekday_shares[offset % 7] for offset in range(days)]


def _shares(history: DataFrame, shop_units: list[int]) -> DataFrame:
    """Compute each product's exponentially weighted share of total units since it went on sale."""
    weighted_units = (units * _DAILY_DECAY**age for age, units in enumerate(shop_units))
    cumulative_units = (
        f"array({', '.join(f'{units}D' for units in accumulate(weighted_units))})"
    )
    days_on_sale = f"greatest(max(age) + 1, {_LEVEL_DAYS})"
    product_units = f"sum(units * pow({_DAILY_DECAY}, age))"
    share = f"coalesce(try_divide({product_units}, element_at({cumulative_units}, {days_on_sale})), 0)"
    return history.groupBy("product_id").agg(F.expr(f"{share} AS share"))
