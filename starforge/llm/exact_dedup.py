"""Incremental exact deduplication of a corpus using stateful streaming.

For each digest, non-expiring RocksDB state stores the id and file location of the first document
seen with it. A document with a known digest is compared byte for byte with that first document,
so a hash collision cannot merge different texts.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from starforge.llm.corpus import (
    eager,
    select_document_texts,
    inner_join_sparse,
    text_or_empty,
)
from starforge.operators.joins import lookup
from starforge.runtime.files import Folder
from starforge.runtime.scratch import land, materialize, scratch_dir, scratch_scope
from starforge.runtime.session import overridden

_DOCUMENT_SCHEMA = "doc_id long, text string"
_ARRIVAL_SCHEMA = "digest binary, doc_id long, locator struct<file: string, row: long>"
_LEDGER_SCHEMA = "doc_id long, first_id long, digest binary, collided_text string"
# Files to reread are selected by path hash bucket, which bounds the list collected to the driver.
_FILE_BUCKETS = 1 << 16

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_STATE_SETTINGS = {
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE_PREFIX}.rocksdb.boundedMemoryUsage": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.maxMemoryUsageMB": "256",
    f"{_STATE_STORE_PREFIX}.rocksdb.allowFAllocate": "false",
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
    f"{_STATE_STORE_PREFIX}.unloadOnCommit": "true",
}


def sha256(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of the UTF-8 encoded text."""
    return F.unhex(F.sha2(text, 256))


@dataclass(frozen=True)
class ExactDeduplicator:
    """Finds exact duplicate texts in `source`, a Parquet file or an append-only directory.

    State, checkpoints and results are stored in `folder`, so the job resumes after a restart or
    crash. Processed files must not change, because the state references their rows. Null text is
    treated as empty, and rows with a null id are dropped. Rows with the same id and text count
    once; an id with two different texts is reported for each. Other columns are ignored, and empty
    input produces empty output.
    """

    spark: SparkSession
    source: str
    folder: str
    max_files_per_batch: int | None = None
    digest: Callable[[Column], Column] = sha256

    def catch_up(self) -> None:
        """Process the files added since the last call."""
        spark = self.spark
        arrivals_path = f"{self.folder}/arrivals"
        # Pass the path as a glob so the source can be a single file or a directory.
        parent, separator, name = self.source.rstrip("/").rpartition("/")
        texts = _select_texts_with_locator(
            spark.readStream.schema(_DOCUMENT_SCHEMA).parquet(
                f"{parent}{separator}{{{name}}}"
            )
        )
        digests = texts.select(
            self.digest(F.col("text")).alias("digest"), "doc_id", "locator"
        )
        self._run(
            "digests",
            digests.writeStream.format("parquet").option("path", arrivals_path),
        )

        reader = spark.readStream.schema(_ARRIVAL_SCHEMA)
        if self.max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_batch)
        arrivals = reader.parquet(arrivals_path)
        stream = arrivals.unionByName(
            _find_repeated_digests(arrivals), allowMissingColumns=True
        )
        self._run(
            "state", stream.writeStream.outputMode("update").foreachBatch(self._record)
        )

    def ledger(self) -> DataFrame:
        """Return each ingested row's `doc_id`, `digest` and the `first_id` seen with that digest.

        `collided_text` is null except on a hash collision, where the text differs from that of
        the first document.
        """
        Folder(self.spark, self.folder).make_folder("ledger")
        return self.spark.read.schema(_LEDGER_SCHEMA).parquet(f"{self.folder}/ledger")

    def groups(self) -> DataFrame:
        """Return `keep_id`, `group_size` and `kept` for each document processed so far.

        `keep_id` is the largest id among the documents with the same text.
        """
        members = self.ledger().selectExpr(
            "doc_id", "struct(digest, collided_text) AS content"
        )
        members = members.distinct()
        group_stats = members.groupBy("content").agg(
            F.expr("max(doc_id) AS keep_id"), F.expr("count(*) AS group_size")
        )
        return lookup(members, group_stats, "content").selectExpr(
            "doc_id",
            "keep_id",
            "group_size",
            "doc_id = keep_id AS kept",
            "content.digest",
        )

    def _run(self, checkpoint_name: str, writer: DataStreamWriter) -> None:
        settings = {
            key: self.spark.conf.get(key, value)
            for key, value in _ROCKSDB_STATE_SETTINGS.items()
        }
        writer = writer.option(
            "checkpointLocation", f"{self.folder}/checkpoints/{checkpoint_name}"
        )
        with overridden(self.spark, settings):
            query = writer.trigger(availableNow=True).start()
        query.awaitTermination()

    def _record(self, batch: DataFrame, batch_id: int) -> None:
        """Append a micro-batch to the ledger. Replays add identical rows; `groups` deduplicates them."""
        with scratch_scope(self.spark):
            # Read the batch back in the main session, because the streaming session disables AQE.
            batch.write.parquet(batch_path := scratch_dir(self.spark, "batch"))
            rows = self.spark.read.schema(batch.schema).parquet(batch_path)
            repeated_digests = rows.filter("first IS NOT NULL").select(
                "digest", "first"
            )
            arrivals = rows.filter("first IS NULL").drop("first")
            arrivals = materialize(lookup(arrivals, repeated_digests, "digest"))
            is_candidate = F.expr("first IS NOT NULL AND first.locator != locator")
            entries = self._compared(arrivals.filter(is_candidate)).unionByName(
                arrivals.filter(~is_candidate), allowMissingColumns=True
            )
            entries.selectExpr(
                "doc_id",
                "coalesce(first.doc_id, doc_id) AS first_id",
                "digest",
                "collided_text",
            ).write.parquet(f"{self.folder}/ledger", mode="append")

    def _compared(self, candidates: DataFrame) -> DataFrame:
        """Compare each candidate's text with its digest's first document and add `collided_text`."""
        locators = land(
            candidates.selectExpr(
                "explode(array(locator, first.locator)) locator"
            ).distinct()
        )
        bucket_expr = f"pmod(xxhash64({{}}), {_FILE_BUCKETS})".format
        buckets = (
            locators.rows.selectExpr(bucket_expr("locator.file")).distinct().collect()
        )
        buckets_sql = ", ".join(str(bucket) for (bucket,) in buckets) or "NULL"
        documents = self.spark.read.schema(_DOCUMENT_SCHEMA).parquet(self.source)
        documents = documents.filter(
            f"{bucket_expr('_metadata.file_path')} IN ({buckets_sql})"
        )
        texts = land(
            inner_join_sparse(
                _select_texts_with_locator(documents).select("locator", "text"),
                locators.rows,
                ["locator"],
            )
        )
        if texts.count != locators.count:
            raise RuntimeError(
                f"files in {self.source} have changed since they were read"
            )
        candidate_texts = candidates.join(texts.rows, "locator").withColumn(
            "locator", F.col("first.locator")
        )
        text_pairs = lookup(
            candidate_texts, texts.rows.toDF("locator", "first_text"), "locator"
        )
        return text_pairs.withColumn(
            "collided_text", F.expr("nullif(text, first_text)")
        )


@eager
def duplicate_groups(documents: DataFrame) -> DataFrame:
    """Return `ExactDeduplicator.groups` for a DataFrame, after `corpus.deduplicate_by_id`."""
    spark = documents.sparkSession
    work_dir = scratch_dir(spark, "exact-dedup")
    select_document_texts(documents).write.parquet(f"{work_dir}/texts")
    deduplicator = ExactDeduplicator(spark, f"{work_dir}/texts", work_dir)
    deduplicator.catch_up()
    return deduplicator.groups()


def _select_texts_with_locator(documents: DataFrame) -> DataFrame:
    locator = F.expr(
        "named_struct('file', _metadata.file_path, 'row', _metadata.row_index)"
    )
    valid_documents = documents.filter("doc_id IS NOT NULL")
    return valid_documents.select("doc_id", text_or_empty(), locator.alias("locator"))


def _find_repeated_digests(arrivals: DataFrame) -> DataFrame:
    """Track digests in keyed state and emit the `first` document of each one a batch repeats.

    Partial aggregation reduces a text with millions of copies to one row per task before it reaches
    the state store. The first document is the one with the largest id in the earliest batch.
    """
    sort_key = "struct(current_timestamp() AS seen_at, ~doc_id AS rank, doc_id, locator) AS claim"
    return (
        arrivals.selectExpr("digest", sort_key)
        .groupBy("digest")
        .agg(F.expr("min(claim) AS claim"), F.expr("count(*) AS arrivals"))
        .filter("arrivals > 1")
        .selectExpr("digest", "struct(claim.doc_id, claim.locator) AS first")
    )
