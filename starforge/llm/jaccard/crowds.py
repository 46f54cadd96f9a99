"""Exact prefix filtering for posting lists that are too long to enumerate all pairs.

When a text has many variants, every segment has a long posting list and no probe allocation is
cheap. Rare shingles distinguish the variants, so the sets on those lists are reindexed by their
rarest shingles. Two sets match on the rarest shingle they share, and their overlap cannot exceed
the shingles either has from that position on (Xiao, Wang, Lin and Yu, "Efficient Similarity Joins
for Near Duplicate Detection", 2008). This keeps variants that differ too much off the long lists.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.llm.blocks import iter_text_blocks
from starforge.llm.jaccard.pigeonhole import InvertedIndex
from starforge.llm.jaccard.similarity import JaccardSimilarity
from starforge.operators.joins import lookup
from starforge.runtime.frames import union_all
from starforge.runtime.scratch import land, materialize
from starforge.runtime.session import shuffle_partitions

# A set is prefix-filtered if the posting lists it probes average more than this many candidates.
_CROWDED_COST = 4


def apply_prefix_filter(
    index: InvertedIndex, texts: DataFrame, similarity: JaccardSimilarity
) -> InvertedIndex:
    """Return an index with the same recall guarantee, where high-cost sets probe by their rarest shingles.

    Entries on the new posting lists have a `ceiling`: an upper bound on the set's overlap with any
    candidate that it does not also match on another list.
    """
    avg_costs = index.probes.groupBy("doc_id").agg(F.expr("avg(cost) AS cost"))
    high_cost_ids = land(avg_costs.filter(f"cost > {_CROWDED_COST}").select("doc_id"))
    if not high_cost_ids.count:
        return index
    long_lists = (
        index.probes.join(high_cost_ids.rows, "doc_id").select("list").distinct()
    )
    candidate_ids = lookup(index.postings, long_lists, "list", "left_semi").select(
        "doc_id"
    )
    texts_to_reindex = texts.join(
        candidate_ids.union(high_cost_ids.rows).distinct(), "doc_id", "left_semi"
    )
    prefix_entries = materialize(_select_prefix_shingles(texts_to_reindex, similarity))
    probes = [
        index.probes.join(high_cost_ids.rows, "doc_id", "left_anti"),
        prefix_entries.join(high_cost_ids.rows, "doc_id"),
    ]
    return InvertedIndex(
        materialize(union_all(probes)), union_all([index.postings, prefix_entries])
    )


def _select_prefix_shingles(
    texts: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Select each set's shingles, rarest first, while enough remain to meet the similarity threshold."""
    explode_shingles = partial(_explode_shingles, similarity=similarity)
    # A few texts explode into many rows, so repartition them evenly first.
    repartitioned = texts.repartitionByRange(
        shuffle_partitions(texts.sparkSession), "doc_id"
    )
    shingles = repartitioned.mapInArrow(
        explode_shingles, "doc_id long, size long, list long"
    )
    list_stats = shingles.groupBy("list").agg(
        F.expr("count(*) AS holders"), F.expr("min(size) AS smallest")
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(F.desc("holders"), "list")
    percent = similarity.percent
    return (
        lookup(shingles, list_stats.filter("holders > 1"), "list", "inner")
        .withColumn("ceiling", F.row_number().over(frequency_window).cast("long"))
        .filter(f"100 * ceiling >= {percent} * size")
        .filter(f"{100 + percent} * ceiling >= {percent} * (size + smallest)")
        .select("doc_id", "list", "ceiling")
    )


def _explode_shingles(
    batches: Iterator[pa.RecordBatch], similarity: JaccardSimilarity
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        shingle_sets = similarity.hashed_sets(block["text"])
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        yield pa.record_batch(
            {
                "doc_id": np.repeat(block["doc_id"].to_numpy(), sizes),
                "size": np.repeat(sizes, sizes),
                "list": np.concatenate(shingle_sets).view(np.int64),
            }
        )
