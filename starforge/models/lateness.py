"""Late-delivery prediction using logistic regression on features known at shipping time."""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.dates import date_of_key
from starforge.models import SCORE_DIGITS, TRAINING_CUTOFF
from starforge.plans.star import open_star
from starforge.runtime.scratch import land, materialize, scratch_dir
from starforge.warehouse.schema import FACT_SHIPMENT

_FEATURES = {
    "carrier": "carrier_name",
    "destination": "lower(country)",
    "weekday": "string(weekday(shipped))",
    "season": "string(month(shipped))",
    "promised_days": "string(datediff(estimated, shipped))",
}

# Hashing fixes the model size for any number of carriers and destinations, including unseen ones.
_NUM_HASHED_FEATURES = 4096
_REGULARIZATION = 0.01


def late_delivery_model(
    spark: SparkSession, location: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Train on parcels delivered before `cutoff` and score those shipped on or after it."""
    shipments = open_star(spark, location).fact(
        FACT_SHIPMENT, "shipment_id", "carrier_name", "country", *FACT_SHIPMENT.dates
    )
    date_columns = zip(
        ("shipped", "estimated", "delivered"), map(date_of_key, FACT_SHIPMENT.dates)
    )
    parcels = shipments.withColumns(dict(date_columns)).drop(*FACT_SHIPMENT.dates)
    return score_parcels(
        materialize(parcels.dropna(subset=["shipped", "estimated"])), cutoff
    )


def score_parcels(parcels: DataFrame, cutoff: date) -> DataFrame:
    """Fit and score on parcels with carrier, country and shipped, estimated and delivered dates.

    Parcels with identical features and label are aggregated into one weighted row, so training
    iterates over feature combinations instead of all parcels.
    """
    features = [f"{expression} AS {name}" for name, expression in _FEATURES.items()]
    featurized = parcels.selectExpr("*", *features, "delivered > estimated AS is_late")
    history = featurized.filter(f"delivered < DATE '{cutoff}'")
    training = land(
        history.groupBy(*_FEATURES, F.expr("double(is_late) AS label")).count(),
        late_share=F.expr("coalesce(sum(label * count) / sum(count), 0)"),
    )
    scored = featurized.filter(f"shipped >= DATE '{cutoff}'")
    probability = F.lit(training.figures["late_share"])
    if 0 < training.figures["late_share"] < 1:
        hasher = FeatureHasher(
            numFeatures=_NUM_HASHED_FEATURES,
            inputCols=list(_FEATURES),
            outputCol="features",
        )
        scored = _fit_model(hasher.transform(training.rows)).transform(
            hasher.transform(scored)
        )
        probability = F.round(vector_to_array("probability")[1], SCORE_DIGITS)
    return scored.select(
        "shipment_id", "is_late", probability.alias("late_probability")
    )


def _fit_model(training: DataFrame) -> LogisticRegressionModel:
    """Fit, save and reload the model.

    A newly fitted model references the SparkSession, which cannot be serialized into tasks.
    """
    estimator = LogisticRegression(
        weightCol="count", regParam=_REGULARIZATION, tol=1e-4
    )
    model_path = f"{scratch_dir(training.sparkSession, 'model')}/lateness"
    estimator.fit(training).save(model_path)
    return LogisticRegressionModel.load(model_path)
