"""Run each corpus operator on a full table in a data directory, using standard parameters.

Where an operator returns text or token ids, these queries return digests instead, which are used to
audit a run. Call the operators directly to get the content.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.bpe import encode_texts
from starforge.llm.corpus import select_document_texts
from starforge.llm.exact_dedup import ExactDeduplicator
from starforge.llm.html.extraction import extract_text
from starforge.llm.jaccard.join import near_duplicate_groups
from starforge.llm.license_templates import LICENSE_NAMES, LICENSE_NOTICES
from starforge.llm.licenses import scan_licenses
from starforge.llm.line_dedup import apply_bitmaps, line_bitmaps
from starforge.llm.packing import chunk_documents, assign_chunks_to_sequences
from starforge.llm.quality import classify_quality
from starforge.llm.sharding import assign_shards, shard_for_key
from starforge.runtime.scratch import materialize, scratch_dir

NUM_SHARDS = 24


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 75% Jaccard similarity on five-word shingles."""
    return near_duplicate_groups(read_documents(spark, data_dir))


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot for 24 shards, and its shard after resharding to 25."""
    records = select_document_texts(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "octet_length(text) + 8L AS size",
        "crc32(text) AS text_crc32",
        "'key' AS law",
    )
    sharded = assign_shards(materialize(records), NUM_SHARDS)
    return sharded.withColumn("grown_shard", shard_for_key("doc_id", NUM_SHARDS + 1))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text from each web page."""
    return extract_text(spark.read.parquet(f"{data_dir}/pages.parquet"))


def packing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's sequence and offset when packed into 1,024-token sequences."""
    chunks = chunk_documents(read_documents(spark, data_dir))
    return assign_chunks_to_sequences(
        chunks.selectExpr(
            "doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens"
        )
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines across documents and return line counts and a digest of the kept text."""
    documents = read_documents(spark, data_dir)
    return apply_bitmaps(documents, line_bitmaps(documents)).selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(text, 256) AS kept_sha256"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main metrics, filter result and probability of being good."""
    predictions, _ = classify_quality(read_documents(spark, data_dir))
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return predictions.select("doc_id", *metric_cols, "base_failed", "kept", "quality")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return encode_texts(read_documents(spark, data_dir), round_trip=True).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, in which the largest id is retained."""
    state_dir = scratch_dir(spark, "exact-dedup")
    deduplicator = ExactDeduplicator(spark, f"{data_dir}/documents.parquet", state_dir)
    deduplicator.catch_up()
    return (
        deduplicator.groups()
        .withColumn("text_sha256", F.lower(F.hex("digest")))
        .drop("digest")
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the license names and notices detected in each document.

    `n_base`, `first_word`, `last_word` and `base_labels` cover name matches only.
    """
    scan_results = scan_licenses(
        read_documents(spark, data_dir), LICENSE_NAMES + LICENSE_NOTICES
    )
    name_matches_expr = (
        f"filter(matches, found -> found.template < {len(LICENSE_NAMES)}) AS named"
    )
    format_labels_expr = "array_join(array_sort(array_distinct({}.label)), ',')".format
    return scan_results.selectExpr("*", name_matches_expr).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(named)) AS n_base",
        "array_min(named.start) AS first_word",
        "array_max(named.start) AS last_word",
        f"{format_labels_expr('named')} AS base_labels",
        f"{format_labels_expr('matches')} AS labels",
        "coalesce(array_max(matches.score), 0D) AS score",
    )
