"""Spark session creation and performance tuning."""

import re
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

# None of these settings affect results; jobs run correctly on any session.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Use a shuffled hash join when AQE finds that every build-side partition fits this limit.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Rendering a large plan in full after every stage often takes longer than the stage itself.
    "spark.sql.ui.explainMode": "simple",
    # Each refresh compiles several hundred stages, which the next refresh can reuse.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Recording a Python call site for every column operation triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Narrow rows take about 20x their on-disk size in a task's hash table.
_TASK_BYTES = 16 << 20
_INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_SIZE_LIMITS = {
    "spark.sql.files.maxPartitionBytes": _TASK_BYTES,
    "spark.sql.files.openCostInBytes": _TASK_BYTES // 16,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": _TASK_BYTES,
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Leave `master` unset under spark-submit."""
    builder = SparkSession.builder.appName("starforge")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, for steps with too much fan-out to size by input."""
    default_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    return int(spark.conf.get(_INITIAL_PARTITIONS, None) or default_partitions)


def tune_for_input_size(
    spark: SparkSession, input_bytes: int
) -> AbstractContextManager[None]:
    """Temporarily scale the partition count with input size to keep task size bounded.

    Partitions of this size also allow shuffled hash joins. Existing session settings are
    preserved, except for size limits larger than those in `_SIZE_LIMITS`.
    """
    defaults = {
        _INITIAL_PARTITIONS: max(
            input_bytes // _TASK_BYTES + 1, shuffle_partitions(spark)
        ),
        "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": _TASK_BYTES,
        "spark.sql.ui.explainMode": RECOMMENDED_SETTINGS["spark.sql.ui.explainMode"],
    }
    settings = {}
    for key, value in (defaults | _SIZE_LIMITS).items():
        current_value = spark.conf.get(key, None)
        if current_value is None or (
            key in _SIZE_LIMITS and _parse_bytes(current_value) > value
        ):
            settings[key] = str(value)
    return overridden(spark, settings)


def pack_scan_partitions(spark: SparkSession) -> AbstractContextManager[None]:
    """Pack files into full-sized scan partitions, for jobs that read many tables concurrently.

    Use within `tune_for_input_size`. By default, Spark splits even small tables across all cores.
    """
    return overridden(spark, {"spark.sql.files.minPartitionNum": "1"})


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _parse_bytes(size: str) -> int:
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** " kmgtp".index(unit)
