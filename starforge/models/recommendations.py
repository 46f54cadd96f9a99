"""Product recommendations based on sales rate, weighted by each customer's category affinity.

The score is a product's sales rate (buyers per day on sale) times the customer's lift for its
category relative to other customers. Products rank the same for every customer within a category,
so the exact top-k is found without scoring every customer-product pair.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.models import TRAINING_CUTOFF
from starforge.operators.joins import lookup
from starforge.operators.ordered import (
    integer_slices,
    repeat_rows,
    with_preceding_totals,
)
from starforge.plans.star import open_star
from starforge.runtime.parallel import run_parallel
from starforge.runtime.scratch import land, materialize

# Weight of the prior (average category affinity), in number of purchases.
_PRIOR_PURCHASES = 4
# Smoothing term added to days on sale, so that a first-day spike does not inflate the sales rate.
_PRIOR_DAYS = 14
# The sales rate (`pace`) is an integer count of buyers per this many days, which is cheap to rank.
_SALES_RATE_DAYS = 1000

# Each product is ranked in two scopes (the `shelf` column): within its category and globally.
_CATEGORY_SCOPE = "concat('shop/', category)"
_GLOBAL_SCOPE = "'shop'"
_RANK_KEY = ("shelf", "place")


def product_recommendations(
    spark: SparkSession,
    location: str,
    cutoff: date = TRAINING_CUTOFF,
    list_length: int = 10,
) -> DataFrame:
    """Return the top unpurchased products for each customer with a purchase before `cutoff`."""
    sales = open_star(spark, location).sales(
        "user_id", "product_id", "day", "category_level1"
    )
    return recommend(sales, cutoff, list_length)


def recommend(sales: DataFrame, cutoff: date, list_length: int) -> DataFrame:
    """Rank products for each customer, using only the `sales` before `cutoff`."""
    purchases = materialize(
        sales.filter(f"day < DATE '{cutoff}'")
        .groupBy("user_id", "product_id")
        .agg(
            F.expr("min(day) AS first_day"),
            F.expr("max((day, category_level1)) AS latest"),
        )
    )
    days_on_sale = f"datediff(DATE '{cutoff}', min(first_day)) + {_PRIOR_DAYS}"
    products = land(
        purchases.groupBy("product_id").agg(
            F.expr("max(latest).category_level1 AS category"),
            F.expr("count(*) AS buyers"),
            F.expr(f"ceil(count(*) * {_SALES_RATE_DAYS} / ({days_on_sale})) AS pace"),
        ),
        purchases=F.expr("coalesce(sum(buyers), 0)"),
    )
    category_shares = products.rows.groupBy("category").agg(
        F.expr(f"sum(buyers) / {products.figures['purchases']} AS share")
    )
    purchase_counts = (
        lookup(purchases, products.rows, "product_id")
        .groupBy("user_id", "category")
        .count()
    )
    affinities, rankings = run_parallel(
        sales.sparkSession,
        lambda: materialize(lookup(purchase_counts, category_shares, "category")),
        lambda: materialize(_rank_products_by_scope(products.rows)),
    )
    rank_window = Window.partitionBy("user_id").orderBy(F.desc("score"), "product_id")
    return (
        _generate_candidates(affinities, rankings, list_length)
        .join(purchases, ["user_id", "product_id"], "left_anti")
        .withColumn("list_rank", F.row_number().over(rank_window))
        .filter(f"list_rank <= {list_length}")
        .select("user_id", "list_rank", "product_id", "score")
    )


def _rank_products_by_scope(products: DataFrame) -> DataFrame:
    """Add each product's zero-based sales-rate rank (`place`), within its category and globally."""
    scopes = f"explode(array({_CATEGORY_SCOPE}, {_GLOBAL_SCOPE})) AS shelf"
    return with_preceding_totals(
        products.selectExpr("product_id", "category", "pace", scopes),
        group=["shelf"],
        order="product_id",
        slices=["-pace", *integer_slices("product_id")],
        totals={"place": "1"},
    )


def _generate_candidates(
    affinities: DataFrame, rankings: DataFrame, list_length: int
) -> DataFrame:
    """Generate and score the products that could make each customer's top-k list.

    If a customer has bought n products in a scope, its top n + `list_length` hold enough new ones.
    Products in categories they never bought from come from the global ranking and are scored by
    sales rate alone.
    """

    def get_top_products(counts: DataFrame, scope: str) -> DataFrame:
        depths = counts.selectExpr(
            "*", f"{scope} AS shelf", f"count + {list_length} AS depth"
        )
        ranks = repeat_rows(depths, ["user_id", "shelf"], "depth", "place")
        return lookup(
            ranks,
            rankings.withColumnRenamed("category", "filed_under"),
            _RANK_KEY,
            "inner",
        )

    sales_rate = f"pace / {_SALES_RATE_DAYS}"
    personalized = get_top_products(affinities, _CATEGORY_SCOPE).selectExpr(
        "user_id",
        "product_id",
        f"{sales_rate} * (1 + count / share / {_PRIOR_PURCHASES}) AS score",
    )
    global_top = get_top_products(
        affinities.groupBy("user_id").agg(F.expr("sum(count) AS count")), _GLOBAL_SCOPE
    )
    purchased_categories = affinities.selectExpr("user_id", "category AS filed_under")
    baseline = lookup(
        global_top, purchased_categories, purchased_categories.columns, "left_anti"
    )
    return personalized.unionByName(
        baseline.selectExpr("user_id", "product_id", f"{sales_rate} AS score")
    )
