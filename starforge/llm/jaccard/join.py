"""Find similar document pairs and group near duplicates into connected components.

Identical texts are deduplicated to their lowest id before the join. Candidates come from the
pigeonhole index and are verified against the actual words, so no link (similar pair) is missed and
hash collisions cannot cause false positives.
"""

from collections.abc import Iterator
from functools import lru_cache, partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.blocks import ROW_BYTES
from starforge.llm.corpus import (
    eager,
    select_document_texts,
    inner_join_sparse,
    exclude_documents,
)
from starforge.llm.jaccard.census import count_shared_shingles
from starforge.llm.jaccard.crowds import apply_prefix_filter
from starforge.llm.jaccard.pigeonhole import (
    InvertedIndex,
    build_index,
    build_leading_postings,
)
from starforge.llm.jaccard.similarity import JaccardSimilarity
from starforge.operators.components import find_lowest_reachable
from starforge.operators.joins import lookup
from starforge.runtime.scratch import Landed, land, materialize
from starforge.runtime.session import shuffle_partitions

_LINK_SCHEMA = "doc_id long, other_id long, high_label long, low_label long, n_common long, n_union long"
_OTHER_IS_SMALLER = "struct(other.size, other.doc_id) < struct(one.size, one.doc_id)"
_TEXT_BYTES_PER_TASK = 32 << 20


class JaccardJoin:
    """A Jaccard self-join. The constructor reads the corpus and materializes the texts that could match.

    Null texts are treated as empty, and a text without words matches nothing, not even its
    duplicates. Null and duplicate ids are handled by `corpus.deduplicate_by_id`. Other columns are
    ignored, and empty input gives empty output. Set sizes are counted over 64-bit shingle hashes.
    """

    def __init__(
        self, documents: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
    ):
        self._similarity = similarity
        texts = select_document_texts(documents)
        digests = land(
            texts.selectExpr(
                "doc_id", "unhex(sha2(text, 256)) digest", "octet_length(text) bytes"
            ),
            volume=F.expr(f"coalesce(sum(bytes + {ROW_BYTES}L), 0)"),
        )
        min_ids = digests.rows.groupBy("digest").agg(F.expr("min(doc_id) AS set_id"))
        self._copies = materialize(
            lookup(digests.rows, min_ids, "digest").drop("digest", "bytes")
        )
        distinct_texts = exclude_documents(
            texts, self._copies.filter("doc_id != set_id")
        )
        self._counted = materialize(
            count_shared_shingles(distinct_texts, similarity, digests.figures["volume"])
        )
        overlap_filter = f"size > 0 AND 100 * shared >= {similarity.percent} * size"
        self._sets = self._counted.filter(overlap_filter)
        candidate_texts = land(
            inner_join_sparse(texts, self._sets.select("doc_id"), ["doc_id"]),
            volume=F.expr(f"coalesce(sum(octet_length(text) + {ROW_BYTES}L), 0)"),
        )
        self._texts = candidate_texts.rows
        self._volume = candidate_texts.figures["volume"]

    def members(self) -> DataFrame:
        """Return each document's `n_shingles` and the `representative_id` used for it in `pairs`."""
        return self._per_document(None, "representative_id")

    def pairs(self) -> DataFrame:
        """Return all similar pairs of representatives (`doc_id` > `other_id`) with `n_common` and `n_union`.

        A group of n near duplicates has up to n * (n - 1) / 2 pairs. `components` avoids enumerating them.
        """
        probes, postings = self._described(
            self._index(_with_component_labels(self._texts, None)), None
        )
        candidates = lookup(probes, postings, "list", "inner").filter(_OTHER_IS_SMALLER)
        links = self._verified(candidates, self._texts)
        return links.rows.drop("high_label", "low_label")

    def components(self) -> DataFrame:
        """Return each document's `n_shingles` and `component_id`, the lowest id in its connected component.

        Pairs within a component are never generated. Each set is first compared with one pivot per
        leading posting list, which connects a group of near duplicates in linear time. The full
        index then only has to find cross-component links, and holds only the sets that could have
        one. Its probes are compared with the pivot of their list, then with one pivot per other
        component on that list until nothing more merges, and finally with the remaining members of
        those components, so that no link is missed.
        """
        leading_postings = materialize(
            build_leading_postings(
                _with_component_labels(self._texts, None), self._similarity
            )
        )
        labels = self._linked_to_pivots(
            InvertedIndex(leading_postings, leading_postings), None, self._texts
        )
        unresolved_texts = self._unsettled(labels)
        if unresolved_texts.count:
            labels = self._linked_across(unresolved_texts.rows, labels)
        return self._per_document(labels, "component_id")

    def _unsettled(self, labels: DataFrame | None) -> Landed:
        """Return the labelled texts whose component overlaps others enough for a cross-component link.

        Near duplicates mostly share shingles only with each other, so few texts remain.
        """
        texts = _with_component_labels(self._texts, labels)
        if labels is None:
            return land(texts)
        num_partitions = max(
            self._volume // _TEXT_BYTES_PER_TASK, shuffle_partitions(texts.sparkSession)
        )
        # Co-locate each component's texts so their common shingles are counted once.
        repartitioned = texts.repartitionByRange(num_partitions, "label", "doc_id")
        component_texts = repartitioned.selectExpr("label AS doc_id", "text")
        component_counts = count_shared_shingles(
            component_texts, self._similarity, self._volume
        )
        overlap_bounds = component_counts.selectExpr(
            "doc_id AS label", "shared AS reach"
        )
        set_stats = lookup(
            _with_component_labels(self._sets, labels), overlap_bounds, "label", "inner"
        )
        candidate_sets = set_stats.filter(
            f"100 * reach >= {self._similarity.percent} * size"
        )
        candidate_labels = materialize(candidate_sets.select("doc_id", "label"))
        return land(inner_join_sparse(self._texts, candidate_labels, ["doc_id"]))

    def _linked_across(
        self, texts: DataFrame, labels: DataFrame | None
    ) -> DataFrame | None:
        index = self._index(texts)
        labels = self._linked_to_pivots(index, labels, texts)
        while True:
            probes, postings = self._described(index, labels)
            pivots = postings.groupBy("list", "other_label").agg(
                F.expr("min(other) AS other"),
                F.expr("count(*) > 1 AS has_more"),
                F.expr(
                    "struct(min(other.size) AS size, max(other.shared) AS shared) AS best"
                ),
            )
            cross_component_pairs = land(
                lookup(probes, pivots, "list", "inner")
                .filter(f"label != other_label AND {self._overlap_suffices('best')}")
                .drop("best")
            )
            if not cross_component_pairs.count:
                return labels
            links = self._verified(cross_component_pairs.rows, texts)
            if not links.count:
                pending_probes = cross_component_pairs.rows.filter("has_more").drop(
                    "other"
                )
                remaining_pairs = lookup(
                    pending_probes, postings, ["list", "other_label"], "inner"
                ).filter(_OTHER_IS_SMALLER)
                return _merge_components(labels, self._verified(remaining_pairs, texts))
            labels = _merge_components(labels, links)

    def _linked_to_pivots(
        self, index: InvertedIndex, labels: DataFrame | None, texts: DataFrame
    ) -> DataFrame | None:
        probes, postings = self._described(index, labels)
        pivots = postings.groupBy("list").agg(
            F.expr("min(struct(other, other_label)) AS pivot")
        )
        candidates = lookup(probes, pivots.select("list", "pivot.*"), "list", "inner")
        return _merge_components(
            labels, self._verified(candidates.filter("label != other_label"), texts)
        )

    def _index(self, labelled_texts: DataFrame) -> InvertedIndex:
        index = build_index(labelled_texts, self._similarity)
        return apply_prefix_filter(
            index, labelled_texts.drop("label"), self._similarity
        )

    def _described(
        self, index: InvertedIndex, labels: DataFrame | None
    ) -> tuple[DataFrame, DataFrame]:
        """Join labels and set statistics onto the probes (as `one`) and the postings (as `other`).

        The structs sort by unshared shingle count first, so the minimum is the most representative set.
        """

        def add_set_stats(entries: DataFrame) -> DataFrame:
            shared_expr = (
                "least(shared, ceiling)" if "ceiling" in entries.columns else "shared"
            )
            return entries.join(
                _with_component_labels(self._sets, labels), "doc_id"
            ).selectExpr(
                "list",
                "label",
                f"struct(size - {shared_expr} AS own, size, doc_id, {shared_expr} AS shared)",
            )

        return (
            add_set_stats(index.probes).toDF("list", "label", "one"),
            add_set_stats(index.postings).toDF("list", "other_label", "other"),
        )

    def _overlap_suffices(self, other_column: str = "other") -> str:
        """Build a SQL predicate checking that both sets have enough shared shingles to meet the threshold."""
        percent = self._similarity.percent
        max_overlap = f"least(one.shared, {other_column}.shared)"
        return f"{100 + percent} * {max_overlap} >= {percent} * (one.size + {other_column}.size)"

    def _verified(self, candidates: DataFrame, texts: DataFrame) -> Landed:
        id_columns = "one.doc_id, other.doc_id"
        pairs = (
            candidates.filter(
                f"one.doc_id != other.doc_id AND {self._overlap_suffices()}"
            )
            .selectExpr(
                f"greatest({id_columns}) AS doc_id",
                f"least({id_columns}) AS other_id",
                "greatest(label, other_label) AS high_label",
                "least(label, other_label) AS low_label",
            )
            .distinct()
        )
        texts = texts.selectExpr("doc_id", "binary(text) AS text")
        pairs = lookup(pairs, texts, "doc_id", "inner")
        pairs = lookup(pairs, texts.toDF("other_id", "other_text"), "other_id", "inner")
        return land(
            pairs.mapInArrow(
                partial(_compare, similarity=self._similarity), _LINK_SCHEMA
            )
        )

    def _per_document(self, labels: DataFrame | None, name: str) -> DataFrame:
        """Propagate each set's size and label to all documents with the same text."""
        set_stats = _with_component_labels(self._counted, labels).withColumnRenamed(
            "doc_id", "set_id"
        )
        return lookup(self._copies, set_stats, "set_id").selectExpr(
            "doc_id", "size AS n_shingles", f"IF(size = 0, doc_id, label) AS {name}"
        )


@eager
def near_duplicate_groups(
    documents: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> DataFrame:
    """Compute `JaccardJoin.components` and clean up the join's intermediate tables."""
    return JaccardJoin(documents, similarity).components()


def _with_component_labels(rows: DataFrame, labels: DataFrame | None) -> DataFrame:
    """Add a `label` column with the lowest id in each row's current component."""
    if labels is None:
        return rows.withColumn("label", F.col("doc_id"))
    return rows.join(labels, "doc_id", "left").withColumn(
        "label", F.coalesce("label", "doc_id")
    )


def _merge_components(labels: DataFrame | None, links: Landed) -> DataFrame | None:
    """Update the labels with new links. Each component is contracted to one node, regardless of size."""
    if not links.count:
        return labels
    label_updates = find_lowest_reachable(links.rows.select("high_label", "low_label"))
    if labels is None:
        return label_updates.toDF("doc_id", "label")
    members = lookup(labels, label_updates.toDF("label", "lower"), "label")
    return materialize(
        members.selectExpr("doc_id", "coalesce(lower, label) label").union(
            label_updates
        )
    )


def _compare(
    batches: Iterator[pa.RecordBatch], similarity: JaccardSimilarity
) -> Iterator[pa.RecordBatch]:
    # Pairs arrive grouped by one side of the join, so a small cache is enough.
    get_shingles = lru_cache(maxsize=4)(similarity.shingles)
    for batch in batches:
        overlaps, union_sizes = [], []
        for text, other_text in zip(batch["text"], batch["other_text"]):
            shingles = get_shingles(text.as_py())
            other_shingles = get_shingles(other_text.as_py())
            overlaps.append(len(shingles & other_shingles))
            union_sizes.append(len(shingles) + len(other_shingles) - overlaps[-1])
        yield (
            batch.select(["doc_id", "other_id", "high_label", "low_label"])
            .append_column("n_common", pa.array(overlaps, pa.int64()))
            .append_column("n_union", pa.array(union_sizes, pa.int64()))
            .filter(
                [
                    100 * n_common >= similarity.percent * n_union
                    for n_common, n_union in zip(overlaps, union_sizes)
                ]
            )
        )
