"""Return risk per order line, from product return rates shrunk toward category and global rates.

A product with few sales mostly takes its category's rate, and one with many its own observed rate
(empirical Bayes). The model needs three aggregations regardless of the number of products.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.models import SCORE_DIGITS, TRAINING_CUTOFF
from starforge.operators.joins import lookup
from starforge.plans.star import open_star
from starforge.runtime.scratch import land, materialize
from starforge.warehouse.schema import FACT_RETURN

# Weight of the prior (the parent level's rate) for categories and products, in number of sales.
_CATEGORY_PRIOR_SALES = 100
_PRODUCT_PRIOR_SALES = 40

# Most returns occur within this window. More recent sales are weighted by the fraction elapsed.
_RETURN_WINDOW_DAYS = 21


def return_risk_model(
    spark: SparkSession, location: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Train on sales and returns before `cutoff` and score the sales on or after it."""
    star = open_star(spark, location)
    sales = star.sales("order_item_id", "day", "product_id", "category_level1").drop(
        "net"
    )
    returns = star.fact(FACT_RETURN, "order_item_id", "day")
    first_returns = returns.groupBy("order_item_id").agg(
        F.expr("min(day) AS returned_on")
    )
    return score_sales(
        materialize(sales.join(first_returns, "order_item_id", "left")), cutoff
    )


def score_sales(sales: DataFrame, cutoff: date) -> DataFrame:
    """Fit and score on sales with a day, product, category and first `returned_on` date."""
    before_cutoff = f"< DATE '{cutoff}'"
    days_observed = f"least(datediff(DATE '{cutoff}', day), {_RETURN_WINDOW_DAYS})"
    history = land(
        sales.filter(f"day {before_cutoff}")
        .groupBy("category_level1", "product_id")
        .agg(
            F.expr(f"count_if(returned_on {before_cutoff}) AS returned"),
            F.expr(f"sum({days_observed}) AS days"),
        ),
        overall=_smoothed_return_rate(
            "sum(returned)", "sum(days)", "0.5D", prior_sales=1
        ),
    )
    scored = sales.filter(f"NOT day {before_cutoff}").withColumn(
        "rate", F.lit(history.figures["overall"])
    )
    prior_weights = {
        "category_level1": _CATEGORY_PRIOR_SALES,
        "product_id": _PRODUCT_PRIOR_SALES,
    }
    for level, prior_sales in prior_weights.items():
        totals = history.rows.groupBy(level).agg(
            F.expr("sum(returned) AS returned"), F.expr("sum(days) AS days")
        )
        rate = _smoothed_return_rate("returned", "days", "rate", prior_sales)
        scored = (
            lookup(scored, totals, level)
            .withColumn("rate", rate)
            .drop("returned", "days")
        )
    return scored.selectExpr(
        "order_item_id",
        "returned_on IS NOT NULL AS was_returned",
        f"round(rate, {SCORE_DIGITS}) AS return_probability",
    )


def _smoothed_return_rate(
    return_count: str, days_observed: str, prior_rate: str, prior_sales: int
) -> Column:
    returns = f"coalesce({return_count}, 0) + {prior_sales} * {prior_rate}"
    sales = f"coalesce({days_observed}, 0) / {_RETURN_WINDOW_DAYS} + {prior_sales}"
    return F.expr(f"least(({returns}) / ({sales}), 1)")
