"""Streaming readers for the source tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starforge.runtime.files import Folder
from starforge.runtime.frames import ddl, union_all
from starforge.runtime.parallel import map_parallel
from starforge.runtime.scratch import scratch_dir
from starforge.runtime.session import shuffle_partitions
from starforge.sources.base import Source
from starforge.sources.tables import SourceTable

# Below this row count, opening and committing a state store costs more than processing its rows.
_MIN_ROWS_PER_STATE_STORE = 25_000
# Target rows per state store once every core has one.
_ROWS_PER_FULL_STATE_STORE = 2_000_000


@dataclass(frozen=True)
class Feed:
    """Streaming file source over the `<folder>/<table>.parquet/` directories a poller appends to.

    Jobs check for new files at the trigger `interval`, such as '1 minute'. Without an interval,
    they process all available files and stop. `state_partitions` is fixed when a job first starts
    and defaults to the session's shuffle partition count.
    """

    spark: SparkSession
    folder: str
    interval: str | None = None
    max_files_per_batch: int | None = None
    state_partitions: int | None = None

    def states(self, table: SourceTable) -> DataFrame:
        """Read the table as a stream using its declared schema."""
        reader = self.spark.readStream.schema(ddl(table.columns))
        if self.max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_batch)
        return reader.parquet(
            f"{self.folder}/{table.name}.parquet", recursiveFileLookup=True
        )

    def all_states(self, tables: Sequence[SourceTable]) -> DataFrame:
        """Union several tables into one stream so that each micro-batch processes them together."""
        return union_all(
            self.states(table)
            .drop(*table.unused)
            .select(F.struct("*").alias(table.name))
            for table in tables
        )


def select_table_rows(batch_df: DataFrame, table: SourceTable) -> DataFrame:
    """Select one table's rows from a micro-batch of `Feed.all_states`."""
    return batch_df.filter(f"{table.name} IS NOT NULL").select(f"{table.name}.*")


def replay(
    source: Source,
    tables: Sequence[SourceTable],
    start_query: Callable[[Feed], StreamingQuery],
    num_batches: int = 3,
) -> None:
    """Run a streaming job over all stored rows of `tables`, for backfills or testing.

    Rows are assigned to batches round-robin, spreading out each record's states and duplicates.
    The job stops after each batch and resumes from its checkpoint for the next.
    """
    spark = source.spark
    folder = Folder(spark, scratch_dir(spark, "replay"))

    def stage_batches(table: SourceTable) -> int:
        batch_expr = F.monotonically_increasing_id() % num_batches
        df = source.states(table).withColumn("delivery", batch_expr)
        df.write.partitionBy("delivery").parquet(
            f"{folder.location}/waiting/{table.name}"
        )
        folder.make_folder(f"{table.name}.parquet")
        return df.count()

    total_rows = sum(map_parallel(spark, tables, stage_batches).values())
    feed = Feed(
        spark, folder.location, state_partitions=_state_partitions(spark, total_rows)
    )
    for batch_index in range(num_batches):
        for table in tables:
            staging_path = f"waiting/{table.name}/delivery={batch_index}"
            if folder.exists(staging_path):
                folder.move(
                    staging_path, f"{table.name}.parquet/delivery-{batch_index}"
                )
        start_query(feed).awaitTermination()


def _state_partitions(spark: SparkSession, row_count: int) -> int:
    """Choose the number of state store partitions for `row_count` rows.

    Each task reports metrics for all stores, so driver load is quadratic in the partition count.
    """
    base_partitions = min(
        row_count // _MIN_ROWS_PER_STATE_STORE + 1,
        spark.sparkContext.defaultParallelism,
    )
    return min(
        max(base_partitions, row_count // _ROWS_PER_FULL_STATE_STORE + 1),
        shuffle_partitions(spark),
    )
