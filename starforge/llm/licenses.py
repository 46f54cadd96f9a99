"""Detect license names and notices in text using k-gram matching and diagonal voting.

Each word k-gram in a document is joined to its positions in the templates. Hits from a copy of a
template share one diagonal (text position minus template position), and inserted or deleted words
shift later hits to a nearby diagonal. Bands of diagonals with enough votes become candidates and
are verified against the actual words. The band width, vote threshold and k are derived from the
minimum score, so candidate selection has no false negatives.
"""

import heapq
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.llm.blocks import (
    lengths_to_offsets,
    build_byte_class,
    to_bytes_list,
    positions_within_segments,
    rolling_hashes,
    iter_text_blocks,
    count_words,
    hash_words,
)
from starforge.llm.corpus import left_join_sparse, eager, select_document_texts
from starforge.llm.license_templates import TEMPLATES, LicenseTemplate
from starforge.runtime.frames import literal_rows
from starforge.runtime.scratch import materialize

# Matches digits, lowercase letters and all non-ASCII bytes.
_WORD_PATTERN = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_WORD_BYTES = build_byte_class(_WORD_PATTERN.pattern)
# Limits the size of the broadcast template index, which has about one row per word.
_MAX_TEMPLATE_WORDS = 1_000_000

_INDEX_SCHEMA = "gram long, template int, place int, size int, slack int, min_votes int"
_MATCH_TYPE = pa.struct(
    {
        "template": pa.int32(),
        "label": pa.string(),
        "start": pa.int64(),
        "stop": pa.int64(),
        "score": pa.float64(),
    }
)
_SCAN_RESULT_SCHEMA = """doc_id long, n_words long,
    matches array<struct<template: int, label: string, start: long, stop: long, score: double>>"""


@eager
def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_score: float = 0.8,
    gram_words: int = 3,
) -> DataFrame:
    """Scan the full text of each document for license templates.

    Returns `doc_id`, `n_words` and `matches` (sorted by start). Matching ignores ASCII case and
    punctuation. Each match has a `template` index, a `label`, a word range [`start`, `stop`) and a
    `score`: 2 * aligned words / (span words + template words). Exact templates require a score of 1
    and report every occurrence, including overlaps. Other templates require `min_score`, and only
    the best of a template's overlapping spans is kept. `gram_words` is the maximum k-gram size used
    for voting and does not affect the result.

    Null or empty text has no words and no matches. Null and duplicate ids are handled by
    `corpus.deduplicate_by_id`. Other columns are ignored. Empty input returns no rows.
    """
    template_words = [_words(template.wording.encode()) for template in templates]
    if (
        not template_words
        or not all(template_words)
        or sum(map(len, template_words)) > _MAX_TEMPLATE_WORDS
    ):
        raise ValueError(
            f"templates need a word each, and {_MAX_TEMPLATE_WORDS} at most in all"
        )
    if not 0 < min_score <= 1:
        raise ValueError("min_score must be above 0, and 1 at most")
    texts = select_document_texts(documents)
    voting_rules = [
        _derive_voting_rule(len(words), 1 if template.exact else min_score, gram_words)
        for template, words in zip(templates, template_words)
    ]
    index = _build_template_index(templates, voting_rules)
    sizes = sorted({size for size, _, _ in voting_rules})
    hits = (
        texts.mapInArrow(
            partial(_hash_kgrams, sizes=sizes), "doc_id long, grams array<long>"
        )
        .selectExpr("doc_id", "posexplode(grams) AS (position, gram)")
        .join(
            F.broadcast(literal_rows(documents.sparkSession, index, _INDEX_SCHEMA)),
            "gram",
        )
    )
    verify = partial(_verify_candidates, templates=templates, min_score=min_score)
    return left_join_sparse(
        texts, materialize(_select_candidate_spans(hits)), ["doc_id"]
    ).mapInArrow(verify, _SCAN_RESULT_SCHEMA)


def _derive_voting_rule(
    n_words: int, min_score: float, gram_words: int
) -> tuple[int, int, int]:
    """Return the gram size, slack and vote threshold that select all spans reaching `min_score`.

    With `edits` words inserted or deleted, the score is 2 * aligned / (2 * aligned + edits). Each
    edit shifts the diagonal by one and may end a run of aligned words, and a run has
    `gram_size - 1` fewer votes than words. The gram size is reduced until at least one vote is
    guaranteed.
    """
    aligned = np.arange(1, n_words + 1)
    # The epsilon prevents rounding from excluding a span that scores exactly `min_score`.
    edits = (2 * aligned * (1 - min_score) / min_score + 1e-6).astype(np.int64)
    is_feasible = edits >= n_words - aligned
    runs = np.minimum(edits + 1, aligned)
    gram_size = min(gram_words, n_words)
    while (min_votes := (aligned - runs * (gram_size - 1))[is_feasible].min()) < 1:
        gram_size -= 1
    return gram_size, int(edits[-1]), int(min_votes)


def _build_template_index(
    templates: Sequence[LicenseTemplate], voting_rules: Sequence[tuple[int, int, int]]
) -> Iterator[tuple]:
    for template_id, (template, (gram_size, slack, min_votes)) in enumerate(
        zip(templates, voting_rules)
    ):
        word_hashes, _ = hash_words(pa.array([template.wording]), _WORD_BYTES)
        for position, gram_hash in enumerate(
            rolling_hashes(word_hashes, gram_size).view(np.int64).tolist()
        ):
            yield gram_hash, template_id, position, len(word_hashes), slack, min_votes


def _select_candidate_spans(hits: DataFrame) -> DataFrame:
    """Return each document's candidate `spans`: bands of nearby diagonals with enough votes."""
    group_keys = ["doc_id", "template", "size", "slack", "min_votes"]
    diagonal_votes = hits.groupBy(
        *group_keys, F.expr("position - place AS diagonal")
    ).count()
    diagonal_window = Window.partitionBy(*group_keys).orderBy("diagonal")
    is_band_start = F.col("diagonal") - F.lag("diagonal").over(diagonal_window) > F.col(
        "slack"
    )
    span_expr = """named_struct('template', template, 'start', greatest(min(diagonal) - slack, 0),
        'stop', max(diagonal) + size + slack)"""
    return (
        diagonal_votes.repartition("doc_id")
        .withColumn("apart", is_band_start)
        .withColumn("band", F.count_if("apart").over(diagonal_window))
        .groupBy(*group_keys, "band")
        .agg(F.expr("sum(count) AS votes"), F.expr(f"{span_expr} AS span"))
        .filter("votes >= min_votes")
        .groupBy("doc_id")
        .agg(F.expr("collect_list(span) AS spans"))
    )


def _hash_kgrams(
    batches: Iterator[pa.RecordBatch], sizes: Sequence[int]
) -> Iterator[pa.RecordBatch]:
    """Yield one row per document and gram size, with all k-gram hashes in text order."""
    for block in iter_text_blocks(batches):
        word_hashes, word_counts = hash_words(block["text"], _WORD_BYTES)
        for size in sizes:
            gram_counts = np.maximum(word_counts - size + 1, 0)
            starts = np.repeat(
                lengths_to_offsets(word_counts)[:-1], gram_counts
            ) + positions_within_segments(gram_counts)
            gram_hashes = rolling_hashes(word_hashes, size)[starts].view(np.int64)
            hashes_per_doc = pa.ListArray.from_arrays(
                lengths_to_offsets(gram_counts), gram_hashes
            )
            yield pa.record_batch({"doc_id": block["doc_id"], "grams": hashes_per_doc})


def _verify_candidates(
    batches: Iterator[pa.RecordBatch],
    templates: Sequence[LicenseTemplate],
    min_score: float,
) -> Iterator[pa.RecordBatch]:
    template_words = [_words(template.wording.encode()) for template in templates]

    def find_matches(text: bytes, spans: list[dict]) -> list[tuple]:
        words, doc_matches, regions = _words(text), [], []
        for span in sorted(spans, key=lambda span: (span["template"], span["start"])):
            template_id, start, stop = span["template"], span["start"], span["stop"]
            if templates[template_id].exact:
                if words[start:stop] == template_words[template_id]:
                    doc_matches.append(
                        (template_id, templates[template_id].label, start, stop, 1.0)
                    )
            elif regions and regions[-1][0] == template_id and start < regions[-1][2]:
                regions[-1][2] = max(regions[-1][2], stop)
            else:
                regions.append([template_id, start, stop])
        for template_id, offset, end in regions:
            doc_matches += [
                (
                    template_id,
                    templates[template_id].label,
                    offset + start,
                    offset + stop,
                    score,
                )
                for start, stop, score in _find_alignments(
                    words[offset:end], template_words[template_id], min_score
                )
            ]
        return sorted(doc_matches, key=lambda match: (match[2], match))

    for block in iter_text_blocks(batches):
        matches = [
            find_matches(text, spans) if spans else []
            for text, spans in zip(
                to_bytes_list(block["text"]), block["spans"].to_pylist()
            )
        ]
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "n_words": count_words(block["text"], _WORD_BYTES),
                "matches": pa.array(matches, pa.list_(_MATCH_TYPE)),
            }
        )


def _find_alignments(
    span_words: list[bytes], template_words: list[bytes], min_score: float
) -> Iterator[tuple[int, int, float]]:
    """Yield (start, stop, score) for disjoint alignments that reach `min_score`, best first."""
    template_len = len(template_words)
    word_masks = defaultdict(int)
    for template_pos, word in enumerate(template_words):
        word_masks[word] |= 1 << template_pos
    shared_words = [
        (pos, word_masks[word])
        for pos, word in enumerate(span_words)
        if word in word_masks
    ]
    covered = bytearray(len(span_words))
    full_mask = (1 << template_len) - 1

    def find_best_alignment(first_idx: int) -> tuple[float, int]:
        # Bit-parallel longest common subsequence: each cleared bit represents an aligned word.
        start = shared_words[first_idx][0]
        unaligned = full_mask
        best = (0.0, 0)
        for last_idx in range(first_idx, len(shared_words)):
            pos, mask = shared_words[last_idx]
            total_len = pos + 1 - start + template_len
            if covered[pos] or 2 * template_len / total_len < max(min_score, best[0]):
                break
            hits = unaligned & mask
            unaligned = ((unaligned + hits) | (unaligned - hits)) & full_mask
            if (score := 2 * (template_len - unaligned.bit_count()) / total_len) > best[
                0
            ]:
                best = (score, pos + 1)
        return best

    # Prioritize start positions by an upper bound on their score. The initial bound assumes that
    # the remaining template suffix matches exactly.
    suffix_lengths = [
        template_len + 1 - (mask & -mask).bit_length() for _, mask in shared_words
    ]
    heap = sorted(
        (-2 * length / (length + template_len), idx)
        for idx, length in enumerate(suffix_lengths)
    )
    while heap and -heap[0][0] >= min_score:
        neg_bound, first_idx = heapq.heappop(heap)
        start, (score, stop) = shared_words[first_idx][0], find_best_alignment(
            first_idx
        )
        if score >= -neg_bound:
            covered[start:stop] = b"\1" * (stop - start)
            yield start, stop, score
        else:
            heapq.heappush(heap, (-score, first_idx))


def _words(text: bytes) -> list[bytes]:
    return _WORD_PATTERN.findall(text.lower())
