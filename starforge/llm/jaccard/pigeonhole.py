"""Pigeonhole signatures that guarantee every similar pair of sets becomes a candidate.

Follows Deng, Li, Wen and Feng, "An Efficient Partition Based Method for Exact Set Similarity Joins"
(2015). For each size band, the shingle universe is hash-partitioned into segments. A set is indexed
by its subset in every segment, and by each of those subsets with one shingle deleted.

A probing set allocates 0, 1 or 2 steps to each segment. One step finds sets that are identical in
that segment, and two also find sets that differ there by one shingle. Any set not found therefore
differs by at least as many shingles as there were steps. Allocating one step more than the maximum
allowed distance finds every similar set, and steps can go to the shortest posting lists.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.llm.blocks import (
    lengths_to_offsets,
    mix64,
    positions_within_segments,
    iter_text_blocks,
)
from starforge.llm.corpus import inner_join_sparse
from starforge.llm.jaccard.similarity import JaccardSimilarity
from starforge.operators.joins import lookup
from starforge.runtime.scratch import materialize

_SIGNATURE_SCHEMA = (
    "doc_id long, label long, spare int, segment int, deletion boolean, signature long"
)
# Sentinel `spare` value for a set in a size band above its own, where it is indexed but does not probe.
_GUEST = -1
# Similar sets match in about half of their segments, so this many segments rarely miss a pair.
_LEADING_SEGMENTS = 16


@dataclass(frozen=True)
class InvertedIndex:
    """Two tables of `doc_id` and `list`: the posting lists each set probes, and those it appears on.

    For any two similar sets with different labels, the larger probes a list containing the smaller.
    If they are the same size, both probe. A probe's `cost` is the number of candidates on its list.
    """

    probes: DataFrame
    postings: DataFrame


def build_leading_postings(
    texts: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return `doc_id` and `list` postings for the non-empty subsets in the first few segments."""
    return _compute_signatures(texts, similarity, leading=True).selectExpr(
        "doc_id", "signature AS list"
    )


def build_index(texts: DataFrame, similarity: JaccardSimilarity) -> InvertedIndex:
    """Build an inverted index from `doc_id`, `label` and `text`. Every text must contain a word.

    Sets with the same label need not be compared, so probe costs only count sets with other labels.
    """
    signatures = _compute_signatures(texts, similarity)
    has_candidates = F.expr("min(label) != max(label) AND NOT every(deletion) AS meets")
    shared_signatures = materialize(
        signatures.groupBy("signature")
        .agg(has_candidates)
        .filter("meets")
        .drop("meets")
    )
    entries = materialize(
        inner_join_sparse(signatures, shared_signatures, ["signature"])
    )
    postings = entries.selectExpr(
        "doc_id", "label", "IF(deletion, ~signature, signature) AS list"
    )
    probes = materialize(_select_probes(_estimate_lookup_costs(entries)))
    probed_lists = probes.select("list").distinct()
    return InvertedIndex(
        probes,
        materialize(lookup(postings.drop("label"), probed_lists, "list", "left_semi")),
    )


def _estimate_lookup_costs(entries: DataFrame) -> DataFrame:
    """Return the posting lists that each `step` on a segment would probe, with their `cost`.

    Most sets have enough spare steps to skip every segment in which they have candidates.
    Costs are computed once per list and label, so the large entries table needs only a single join.
    """
    label_counts = materialize(
        entries.groupBy("signature", "label").agg(
            F.expr("count_if(NOT deletion) AS whole"),
            F.expr("count_if(deletion) AS cut"),
        )
    )
    list_lengths = label_counts.groupBy("signature").agg(
        F.expr("sum(whole) AS all_whole"), F.expr("sum(cut) AS all_cut")
    )
    costs = lookup(label_counts, list_lengths, "signature", "inner").selectExpr(
        "signature", "label", "all_whole - whole AS whole", "all_cut - cut AS cut"
    )
    probe_entries = entries.filter(f"spare != {_GUEST}")
    probing_sets = (
        probe_entries.groupBy("doc_id", "spare").count().filter("2 * count > spare")
    )
    lookups = probe_entries.join(materialize(probing_sets.select("doc_id")), "doc_id")
    steps_expr = """inline(IF(deletion,
        array(named_struct('step', 2, 'list', signature, 'cost', whole)),
        array(named_struct('step', 1, 'list', signature, 'cost', whole),
              named_struct('step', 2, 'list', ~signature, 'cost', cut))))"""
    lookups_with_costs = lookup(lookups, costs, ["signature", "label"], "inner")
    return lookups_with_costs.selectExpr("*", steps_expr).filter("cost > 0")


def _select_probes(lookups: DataFrame) -> DataFrame:
    """Select each set's probes by dropping its `spare` most expensive steps.

    A segment's second step requires its first. If the second is cheaper, both are assigned their
    mean cost and dropped together. Segments without candidates have zero cost and no rows.
    """
    segment_costs = (
        lookups.repartition("doc_id")
        .groupBy("doc_id", "spare", "segment")
        .agg(
            F.expr("sum(IF(step = 1, cost, 0)) AS first"),
            F.expr("sum(IF(step = 2, cost, 0)) AS second"),
            F.expr("collect_list(struct(step, list, cost)) AS lookups"),
        )
    )
    step_cost = "IF(taken = 1, least(2 * first, first + second), greatest(2 * second, first + second))"
    cost_window = Window.partitionBy("doc_id").orderBy(
        F.expr(step_cost).desc(), "segment", F.desc("taken")
    )
    return (
        segment_costs.selectExpr("*", "explode(array(1, 2)) AS taken")
        .withColumn("rank", F.row_number().over(cost_window))
        .filter("rank > spare")
        .selectExpr("doc_id", "taken", "inline(lookups)")
        .filter("step = taken")
        .select("doc_id", "list", "cost")
    )


def _compute_signatures(
    texts: DataFrame, similarity: JaccardSimilarity, leading: bool = False
) -> DataFrame:
    def generate_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            subsets, is_nonempty, deletions = _compute_block_signatures(
                block, similarity
            )
            if leading:
                yield subsets.filter(
                    is_nonempty & (subsets["segment"].to_numpy() < _LEADING_SEGMENTS)
                )
            else:
                yield from (subsets, deletions)

    return texts.select("doc_id", "label", "text").mapInArrow(
        generate_signatures, _SIGNATURE_SCHEMA
    )


def _compute_block_signatures(
    block: pa.RecordBatch, similarity: JaccardSimilarity
) -> tuple[pa.RecordBatch, np.ndarray, pa.RecordBatch]:
    """Return the subset signatures, a mask of non-empty subsets, and the deletion signatures.

    A band covers all set sizes with the same bit length. Each set gets signatures in its own band
    and in every higher band that could contain a similar set.
    """
    shingle_sets = similarity.hashed_sets(block["text"])
    band_assignments = [
        (row, size, band)
        for row, size in enumerate(map(len, shingle_sets))
        for band in range(
            size.bit_length(), similarity.largest_partner(size).bit_length() + 1
        )
    ]
    rows, sizes, bands = np.array(band_assignments).T
    # Use enough segments that one step per segment covers the largest set in the band.
    segment_counts = similarity.max_distance((1 << bands) - 1) + 1
    required_steps = similarity.max_distance(sizes) + 1
    spare_steps = np.where(
        2 * sizes >= 1 << bands, 2 * segment_counts - required_steps, _GUEST
    )

    shingles = np.concatenate([shingle_sets[row] for row in rows])
    segments = positions_within_segments(segment_counts)
    shingle_segments = (
        shingles % np.repeat(segment_counts, sizes).view(np.uint64)
    ).view(np.int64)
    subset_indices = (
        np.repeat(lengths_to_offsets(segment_counts)[:-1], sizes) + shingle_segments
    )
    # A subset's signature is a sum of hashes, so deleting a shingle only takes a subtraction.
    subset_signatures = mix64(
        (np.repeat(bands, segment_counts) << 48 | segments).view(np.uint64)
    )
    np.add.at(subset_signatures, subset_indices, shingles)

    def build_batch(counts, segment, signature, deletion: bool) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "doc_id": np.repeat(block["doc_id"].to_numpy()[rows], counts),
                "label": np.repeat(block["label"].to_numpy()[rows], counts),
                "spare": np.repeat(spare_steps, counts).astype(np.int32),
                "segment": segment.astype(np.int32),
                "deletion": np.full(len(segment), deletion),
                "signature": signature.view(np.int64),
            }
        )

    return (
        build_batch(segment_counts, segments, subset_signatures, deletion=False),
        np.bincount(subset_indices, minlength=len(subset_signatures)) > 0,
        build_batch(
            sizes,
            shingle_segments,
            subset_signatures[subset_indices] - shingles,
            deletion=True,
        ),
    )
