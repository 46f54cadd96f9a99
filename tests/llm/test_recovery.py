"""Test that results are unchanged when shuffle output is lost mid-job, as on executor failure."""

import threading
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from starforge.llm import queries
from tests.support.compare import rows_of

SHUFFLING_QUERIES = [
    queries.shard_manifest,
    queries.packing_plan,
    queries.repeated_lines,
    queries.exact_duplicates,
    queries.license_labels,
    queries.near_duplicates,
]


@contextmanager
def losing_shuffle_output(spark: SparkSession) -> Iterator[set[int]]:
    """Drop all shuffle output once per job, yielding a set that collects retried stage IDs."""
    status_tracker = spark.sparkContext.statusTracker()
    map_output_tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    stop_event = threading.Event()
    affected_jobs = set()
    retried_stages = set()

    def inject_shuffle_loss() -> None:
        while not stop_event.wait(0.02):
            active_jobs = set(status_tracker.getActiveJobsIds())
            if active_jobs and active_jobs.isdisjoint(affected_jobs):
                map_output_tracker.removeOutputsOnExecutor("driver")
                affected_jobs.update(active_jobs)
            stages = filter(
                None,
                map(status_tracker.getStageInfo, status_tracker.getActiveStageIds()),
            )
            retried_stages.update(
                stage.stageId for stage in stages if stage.currentAttemptId
            )

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_shuffle_loss)
        try:
            yield retried_stages
        finally:
            stop_event.set()
            future.result()


@pytest.mark.parametrize("query", SHUFFLING_QUERIES)
def test_results_are_unchanged_after_shuffle_output_loss(
    spark, data_root, configure, query
):
    data_dir = str(data_root / "sf0.001")
    expected = rows_of(query(spark, data_dir))
    # Use more tasks than cores so a stage is interrupted partway and only partially recomputed.
    configure(
        {
            "spark.sql.shuffle.partitions": str(
                2 * spark.sparkContext.defaultParallelism
            ),
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    for _ in range(5):
        with losing_shuffle_output(spark) as retried_stages:
            assert rows_of(query(spark, data_dir)) == expected
        if retried_stages:
            return
    pytest.fail("no stage was hit, so nothing was tested")
