"""Deduplicate lines across documents to remove boilerplate such as menus, footers and notices.

Only line hashes are shuffled. They are range-partitioned by (hash, document, position) to avoid
skew: even a line found in a third of the corpus is spread over as many partitions as needed. The
result is a compressed bitmap per document, which can be stored and applied to the text later.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.blocks import (
    lengths_to_offsets,
    to_bytes_list,
    positions_within_segments,
    iter_text_blocks,
)
from starforge.llm.corpus import left_join_sparse, eager, select_document_texts
from starforge.runtime.scratch import materialize
from starforge.runtime.session import shuffle_partitions

_HASHED_LINES_SCHEMA = "doc_id long, n_lines long, lines array<struct<high: long, low: long, position: int>>"
_OCCURRENCE_SCHEMA = "high long, low long, doc_id long, position int, settled boolean"


@eager
def line_bitmaps(documents: DataFrame, min_chars: int = 10) -> DataFrame:
    """Compute which lines to keep, returning `doc_id`, `n_lines`, `n_dropped` and a `keep` bitmap.

    A line's deduplication key is the line with ASCII whitespace trimmed and A-Z lowercased; keys
    are compared by 128-bit hash. A key of at least `min_chars` code points is kept only in the
    lowest `doc_id` that contains it, including any repeats within that document. `keep` is
    run-length encoded as the zero-based `start` and the `length` of each run of retained lines.

    Null or empty text counts as one empty line. Null and duplicate ids are handled by
    `corpus.deduplicate_by_id`. Other columns are ignored. Empty input returns no rows.
    """
    hash_lines = partial(_hash_lines, min_chars=min_chars)
    line_hashes = materialize(
        select_document_texts(documents).mapInArrow(hash_lines, _HASHED_LINES_SCHEMA)
    )
    duplicate_positions = (
        _find_duplicate_lines(line_hashes.selectExpr("doc_id", "inline(lines)"))
        .groupBy("doc_id")
        .agg(F.expr("sort_array(collect_list(position)) AS gaps"))
    )
    runs_expr = """zip_with(
        concat(array(-1), gaps), concat(gaps, array(int(n_lines))),
        (last, next) -> named_struct('start', last + 1, 'length', next - last - 1))"""
    return (
        line_hashes.join(duplicate_positions, "doc_id", "left")
        .withColumn("gaps", F.expr("coalesce(gaps, array())"))
        .selectExpr(
            "doc_id",
            "n_lines",
            "bigint(size(gaps)) AS n_dropped",
            f"filter({runs_expr}, run -> run.length > 0) AS keep",
        )
    )


def apply_bitmaps(documents: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Remove duplicate lines from each document according to its bitmap.

    Returns `doc_id`, `n_lines`, `n_dropped` and the remaining `text` (empty if no lines remain).
    """
    bitmaps_with_drops = bitmaps.filter("n_dropped > 0").select(
        "doc_id", "n_dropped", "keep"
    )
    kept_lines_expr = (
        "flatten(transform(keep, run -> slice(lines, run.start + 1, run.length)))"
    )
    return (
        left_join_sparse(
            select_document_texts(documents), bitmaps_with_drops, ["doc_id"]
        )
        .withColumn("lines", F.split("text", "\n"))
        .selectExpr(
            "doc_id",
            "bigint(size(lines)) AS n_lines",
            "coalesce(n_dropped, 0) AS n_dropped",
            rf"IF(keep IS NULL, text, array_join({kept_lines_expr}, '\n')) AS text",
        )
    )


def _find_duplicate_lines(lines: DataFrame) -> DataFrame:
    """Return `doc_id` and `position` for each line whose hash also occurs in a lower `doc_id`."""
    sort_keys = ["high", "low", "doc_id", "position"]
    candidates = materialize(
        lines.select(*sort_keys)
        .repartitionByRange(shuffle_partitions(lines.sparkSession), *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(_scan_sorted_partition, _OCCURRENCE_SCHEMA)
    )
    boundary_rows = candidates.filter("NOT settled")
    min_doc_ids = boundary_rows.groupBy("high", "low").agg(
        F.expr("min(doc_id) AS owner")
    )
    boundary_duplicates = (
        boundary_rows.join(min_doc_ids, ["high", "low"])
        .filter("doc_id > owner")
        .drop("owner")
    )
    return (
        candidates.filter("settled")
        .unionByName(boundary_duplicates)
        .select("doc_id", "position")
    )


def _scan_sorted_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a sorted partition's cross-document duplicates (`settled`) and its boundary rows.

    The first and last hash may span adjacent partitions, so rows from the first document of each
    are emitted with `settled` false. For the first hash, all of that document's rows are emitted,
    since an earlier partition may have a lower `doc_id`. For the last hash, one row is enough to
    give later partitions a `doc_id` to compare against.
    """
    first_key = carry_row = None
    for batch in batches:
        # Prepend the first row of the current hash group so the group continues across batches.
        lines = batch if carry_row is None else pa.concat_batches([carry_row, batch])
        high, low, doc_id = (
            lines[name].to_numpy() for name in ("high", "low", "doc_id")
        )
        is_group_start = np.concatenate(
            [[True], (high[1:] != high[:-1]) | (low[1:] != low[:-1])]
        )
        group_starts = np.maximum.accumulate(
            np.where(is_group_start, np.arange(len(is_group_start)), 0)
        )
        is_duplicate = doc_id != doc_id[group_starts]
        first_key = first_key or (high[0], low[0], doc_id[0])
        is_first_key = (
            (high == first_key[0]) & (low == first_key[1]) & (doc_id == first_key[2])
        )
        if carry_row is not None:
            is_first_key[0] = False
        yield lines.append_column("settled", pa.array(is_duplicate)).filter(
            is_duplicate | is_first_key
        )
        carry_row = lines.slice(group_starts[-1], 1)
    if carry_row is not None and (high[-1], low[-1]) != first_key[:2]:
        yield carry_row.append_column("settled", pa.array([False]))


def _hash_lines(
    batches: Iterator[pa.RecordBatch], min_chars: int
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        lines = pc.split_pattern(pc.ascii_lower(block["text"]), "\n")
        n_lines = pc.list_value_length(lines).to_numpy().astype(np.int64)
        keys = pc.ascii_trim_whitespace(lines.flatten())
        eligible_indices = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_chars)
        key_bytes = to_bytes_list(keys.take(eligible_indices))
        hash_halves = np.frombuffer(
            b"".join(map(xxhash.xxh3_128_digest, key_bytes)), np.int64
        )
        positions = positions_within_segments(n_lines)[eligible_indices].astype(
            np.int32
        )
        hashes = pa.StructArray.from_arrays(
            [hash_halves[::2], hash_halves[1::2], positions],
            ["high", "low", "position"],
        )
        doc_offsets = np.searchsorted(eligible_indices, lengths_to_offsets(n_lines))
        hashes_per_doc = pa.ListArray.from_arrays(doc_offsets, hashes)
        yield pa.record_batch(
            {"doc_id": block["doc_id"], "n_lines": n_lines, "lines": hashes_per_doc}
        )
