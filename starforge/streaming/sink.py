"""Exactly-once streaming sink that commits each micro-batch as one warehouse run."""

import time
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starforge.plans.load import Loader
from starforge.runtime.scratch import scratch_dir, scratch_scope
from starforge.runtime.session import overridden
from starforge.streaming.feed import Feed
from starforge.warehouse.runs import STREAM, RunInProgressError
from starforge.warehouse.store import Run, Warehouse

BatchHandler = Callable[[Loader, DataFrame], None]

_RETRY_SECONDS = 1

_ROCKSDB_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_stream(
    feed: Feed,
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    handle: BatchHandler,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start or resume the streaming job `name`, checkpointing under the target warehouse."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = warehouse.spark.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        apply_once(warehouse, name, f"{query_id}/{batch_id}", batch, handle)

    trigger = (
        {"processingTime": feed.interval} if feed.interval else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{warehouse.location}/checkpoints/{name}")
        .trigger(**trigger)
        .foreachBatch(process_batch)
    )
    # A query copies the session config on start, so the overrides can be reverted immediately.
    with overridden(feed.spark, _state_settings(feed)):
        return writer.start()


def apply_once(
    warehouse: Warehouse,
    name: str,
    batch_name: str,
    batch: DataFrame,
    handle: BatchHandler,
) -> None:
    """Commit a micro-batch's writes together with `batch_name`, so a replayed batch is skipped.

    The batch is staged to Parquet first. This runs its stateful operators exactly once, and lets
    `handle` use accurate size statistics and adaptive query execution, which stateful streams lack.
    """
    spark = warehouse.spark
    state_key = f"stream:{name}"
    with scratch_scope(spark):
        staging_path = scratch_dir(spark, "micro-batch")
        batch.write.parquet(staging_path)
        if warehouse.snapshot().state.get(state_key) == batch_name:
            return
        with _wait_and_start_run(warehouse) as run:
            handle(Loader(run), spark.read.schema(batch.schema).parquet(staging_path))
            run.state[state_key] = batch_name


def _wait_and_start_run(warehouse: Warehouse) -> Run:
    """Start a run, retrying while another writer is active.

    Unlike a scheduled refresh, a micro-batch cannot be skipped.
    """
    while True:
        try:
            return warehouse.start(STREAM)
        except RunInProgressError:
            time.sleep(_RETRY_SECONDS)


def _state_settings(feed: Feed) -> dict[str, str]:
    """Return the state store config, defaulting to RocksDB unless the session overrides it.

    Without a watermark, state is unbounded and would outgrow the JVM heap.
    """
    settings = {
        key: feed.spark.conf.get(key, None) or value
        for key, value in _ROCKSDB_SETTINGS.items()
    }
    if feed.state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(feed.state_partitions)
    return settings
