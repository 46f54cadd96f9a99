"""Customer segmentation using k-means on recency, frequency and monetary value (RFM)."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.money import money_total
from starforge.plans.star import open_star
from starforge.runtime.scratch import land
from starforge.timeline import REPORT_DATE

# Spending is heavy-tailed; a log transform keeps a few outliers from forming their own clusters.
_RFM_FEATURES = [
    f"log1p(greatest(double({name}), 0))"
    for name in ("recency_days", "order_count", "net_revenue")
]
_SEED = 7


def customer_segments(
    spark: SparkSession,
    location: str,
    report_date: date = REPORT_DATE,
    segments: int = 5,
) -> DataFrame:
    """Return each customer's recency, order count, revenue and segment as of `report_date`."""
    sales = open_star(spark, location).sales("user_id", "order_id", "day")
    customers = (
        sales.filter(f"day <= DATE '{report_date}'")
        .groupBy("user_id")
        .agg(
            F.expr(f"datediff(DATE '{report_date}', max(day)) AS recency_days"),
            F.expr("count(DISTINCT order_id) AS order_count"),
            money_total("sum(net)", "net_revenue"),
        )
    )
    return assign_segments(customers, segments)


def assign_segments(customers: DataFrame, segments: int) -> DataFrame:
    """Add a zero-based `segment` by clustering on the standardized RFM features."""
    landed = land(
        customers,
        means=F.array(*(F.expr(f"avg({feature})") for feature in _RFM_FEATURES)),
        spreads=F.array(
            *(F.expr(f"stddev_pop({feature})") for feature in _RFM_FEATURES)
        ),
    )
    if not landed.count:
        return landed.rows.withColumn("segment", F.lit(0))
    scaled_features = [
        (F.expr(feature) - mean) / stddev if stddev else F.lit(0.0)
        for feature, mean, stddev in zip(
            _RFM_FEATURES, landed.figures["means"], landed.figures["spreads"]
        )
    ]
    featurized = landed.rows.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    k_means = KMeans(
        k=segments, seed=_SEED, maxIter=50, tol=0.01, predictionCol="segment"
    )
    return k_means.fit(featurized).transform(featurized).drop("features")
