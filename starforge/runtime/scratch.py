"""Intermediate tables written to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starforge.runtime.files import Folder

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path, deleted when the enclosing `scratch_scope` or the application exits."""
    if scope_dir := _scope.get():
        return f"{scope_dir}/{prefix}-{uuid.uuid4().hex}"
    return _shared_folder(spark).session_child(f"starforge-{prefix}")


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the context's intermediate tables on exit so they do not accumulate across runs."""
    with _shared_folder(spark).temporary_child("starforge-run") as scope_dir:
        token = _scope.set(scope_dir)
        try:
            yield
        finally:
            _scope.reset(token)


def _shared_folder(spark: SparkSession) -> Folder:
    base_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not base_dir:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        base_dir = tempfile.gettempdir()
    return Folder(spark, base_dir)


@dataclass(frozen=True)
class Landed:
    """A DataFrame materialized to Parquet, with the row count and metrics observed on write."""

    rows: DataFrame
    count: int
    figures: dict[str, Any] = field(default_factory=dict)

    @classmethod
    def nothing(cls, template_df: DataFrame) -> "Landed":
        """Return an empty result with the schema of `template_df`."""
        return cls(template_df.limit(0), 0)


def land(rows: DataFrame, location: str | None = None, **metrics: Column) -> Landed:
    """Write `rows` to Parquet and read them back, observing `metrics` during the write.

    Besides truncating lineage, this gives Spark accurate size statistics, so downstream joins
    broadcast the result exactly when it is small enough.
    """
    spark = rows.sparkSession
    location = location or f"{scratch_dir(spark, 'table')}/rows"
    observation = Observation()
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    rows.observe(
        observation, F.expr("count(*) AS _count"), *metric_exprs
    ).write.parquet(location)
    observed_metrics = dict(observation.get)
    materialized_df = spark.read.schema(rows.schema).parquet(location)
    return Landed(materialized_df, observed_metrics.pop("_count"), observed_metrics)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write `rows` to scratch storage for reuse by downstream steps."""
    return land(rows).rows
