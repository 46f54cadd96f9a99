"""Pipeline that turns raw documents into packed training sequences.

The stages run in order: quality filtering, exact deduplication, near deduplication, then
tokenization and packing. Every stage takes (spark, docs, sf_dir). The three filter stages preserve
all input columns, regardless of their names. Every stage treats null text as empty, drops rows with
a null id, resolves duplicate ids by keeping the row with the maximum text value, and returns an
empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.corpus import deduplicate_by_id, exclude_documents
from starforge.llm.exact_dedup import duplicate_groups
from starforge.llm.jaccard.join import near_duplicate_groups
from starforge.llm.packing import chunk_documents, assign_chunks_to_sequences
from starforge.llm.quality import classify_quality
from starforge.llm.queries import read_documents
from starforge.runtime.scratch import materialize


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the weighted quality rules."""
    docs = deduplicate_by_id(docs)
    quality_results, _ = classify_quality(docs)
    return exclude_documents(docs, quality_results.filter("NOT kept"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact duplicates, keeping the document with the largest id in each group."""
    docs = deduplicate_by_id(docs)
    return exclude_documents(docs, duplicate_groups(docs).filter("NOT kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near duplicates, keeping the document with the smallest id in each group."""
    docs = deduplicate_by_id(docs)
    return exclude_documents(
        docs, near_duplicate_groups(docs).filter("doc_id != component_id")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk, with its token ids and their checksum, in sequence order."""
    return assign_chunks_to_sequences(chunk_documents(docs)).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("quality_rules", drop_poor_documents),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output to Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
