"""Count the shingles that each document shares with any other document.

The count is an upper bound on the document's overlap with any candidate. It prunes most of a corpus
before signatures are computed, and later prunes candidate pairs before their texts are read.

Each distinct shingle in a block of texts is shuffled once, as a 32-bit fingerprint in a message to
its hash bucket. Fingerprint collisions can only increase a count, so the bound always holds.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from starforge.llm.blocks import (
    mix64,
    pack_binary,
    find_run_offsets,
    iter_text_blocks,
    unpack_binary,
)
from starforge.llm.jaccard.similarity import JaccardSimilarity
from starforge.runtime.session import shuffle_partitions

# Text volume per bucket: typically about two million shingles, and at most six million.
_TEXT_BYTES_PER_BUCKET = 12 << 20
_MESSAGE_SCHEMA = "bucket long, kind int, owners binary, payload binary"

# Message kinds, which determine what the payload holds for each document id in `owners`.
_KIND_UNMATCHED = 0  # a fingerprint unique to one document within the block
_KIND_MATCHED = 1  # a fingerprint already counted for all of its documents in the block
_KIND_SIZE = 2  # the document's shingle count
_KIND_SHARED = 3  # a partial count of the document's shared shingles


def count_shared_shingles(
    texts: DataFrame, similarity: JaccardSimilarity, text_bytes: int
) -> DataFrame:
    """Return each `doc_id`'s shingle set `size` and an upper bound on shingles `shared` with other ids.

    Texts with the same id are treated as the union of their sets, making `size` an upper bound too.
    """
    num_partitions = shuffle_partitions(texts.sparkSession)
    buckets = max(text_bytes // _TEXT_BYTES_PER_BUCKET + 1, num_partitions)

    def match_fingerprints(parcels: pa.Table) -> pa.Table:
        return pa.Table.from_batches(list(_match_bucket(parcels, buckets)))

    return (
        # Sort for determinism, so a retried task builds the same blocks and emits the same messages.
        texts.sortWithinPartitions("doc_id")
        .mapInArrow(
            partial(_partition_shingles, similarity=similarity, buckets=buckets),
            _MESSAGE_SCHEMA,
        )
        .groupBy("bucket")
        .applyInArrow(match_fingerprints, _MESSAGE_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(_sum_counts_by_document, "doc_id long, size long, shared long")
    )


def _partition_shingles(
    batches: Iterator[pa.RecordBatch], similarity: JaccardSimilarity, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Hash-partition shingles, pre-aggregating within each block so frequent ones do not cause skew."""
    for block in iter_text_blocks(batches):
        doc_ids, shingle_sets = _shingle_sets_by_id(block, similarity)
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        rows = np.repeat(np.arange(len(shingle_sets), dtype=np.uint64), sizes)
        entries = np.sort(np.concatenate(shingle_sets) << 16 | rows)
        hashes = (entries >> 16).view(np.int64)
        rows = (entries & 0xFFFF).view(np.int64)
        is_first, is_repeated = _flag_first_and_repeated(hashes)
        for kind, mask in (
            (_KIND_UNMATCHED, ~is_repeated),
            (_KIND_MATCHED, is_first & is_repeated),
        ):
            fingerprints, bucket_ids = np.divmod(hashes[mask], buckets)
            # Sort by document within each bucket so the ids compress well in the shuffle.
            order = np.argsort(bucket_ids << 16 | rows[mask])
            yield _pack_messages(
                kind, bucket_ids[order], doc_ids[rows[mask][order]], fingerprints[order]
            )
        relay_buckets = np.repeat(_bucket_for_ids(doc_ids[:1], buckets), len(doc_ids))
        yield _pack_messages(_KIND_SIZE, relay_buckets, doc_ids, sizes)
        yield _pack_messages(
            _KIND_SHARED,
            relay_buckets,
            doc_ids,
            np.bincount(rows[is_repeated], minlength=len(doc_ids)),
        )


def _shingle_sets_by_id(
    block: pa.RecordBatch, similarity: JaccardSimilarity
) -> tuple[np.ndarray, list[np.ndarray]]:
    doc_ids = block["doc_id"].to_numpy()
    shingle_sets = similarity.hashed_sets(block["text"])
    offsets = find_run_offsets(doc_ids)
    return doc_ids[offsets[:-1]], [
        (
            shingle_sets[start]
            if stop - start == 1
            else np.unique(np.concatenate(shingle_sets[start:stop]))
        )
        for start, stop in pairwise(offsets)
    ]


def _match_bucket(parcels: pa.Table, buckets: int) -> Iterator[pa.RecordBatch]:
    """Find fingerprints shared by multiple documents, and route all counts to each document's bucket."""
    unmatched_ids, unmatched_fingerprints = _unpack_messages(parcels, _KIND_UNMATCHED)
    fingerprints = np.concatenate(
        [unmatched_fingerprints, _unpack_messages(parcels, _KIND_MATCHED)[1]]
    )
    entries = np.sort(
        fingerprints.astype(np.int64) << 32 | np.arange(len(fingerprints))
    )
    matched_ids = _find_shared_fingerprint_owners(
        entries[_flag_first_and_repeated(entries >> 32)[1]], unmatched_ids
    )
    shared_counts = np.unique(matched_ids, return_counts=True)
    relayed_counts = [
        (kind, _unpack_messages(parcels, kind)) for kind in (_KIND_SIZE, _KIND_SHARED)
    ]
    for kind, (doc_ids, counts) in [(_KIND_SHARED, shared_counts), *relayed_counts]:
        bucket_ids = _bucket_for_ids(doc_ids, buckets)
        order = np.argsort(bucket_ids)
        yield _pack_messages(kind, bucket_ids[order], doc_ids[order], counts[order])


def _find_shared_fingerprint_owners(
    entries: np.ndarray, doc_ids: np.ndarray
) -> np.ndarray:
    """Return the document id of each unmatched entry whose fingerprint also occurs in another document.

    `entries` must be sorted, with a fingerprint in the high 32 bits and an index in the low 32 bits.
    Indices past the end of `doc_ids` mark fingerprints already matched within a block.
    """
    fingerprints = entries >> 32
    indices = entries & 0xFFFFFFFF
    is_unmatched = indices < len(doc_ids)
    matched = fingerprints[~is_unmatched]
    fingerprints = fingerprints[is_unmatched]
    owner_ids = doc_ids[indices[is_unmatched]]
    newly_matched = fingerprints[1:][
        (fingerprints[1:] == fingerprints[:-1]) & (owner_ids[1:] != owner_ids[:-1])
    ]
    return owner_ids[np.isin(fingerprints, np.concatenate([matched, newly_matched]))]


def _sum_counts_by_document(parcels: pa.Table) -> pa.Table:
    doc_ids = np.unique(_unpack_messages(parcels, _KIND_SIZE)[0])

    def sum_counts(kind: int) -> np.ndarray:
        owner_ids, counts = _unpack_messages(parcels, kind)
        return np.bincount(
            np.searchsorted(doc_ids, owner_ids), counts, len(doc_ids)
        ).astype(np.int64)

    return pa.table(
        {
            "doc_id": doc_ids,
            "size": sum_counts(_KIND_SIZE),
            "shared": sum_counts(_KIND_SHARED),
        }
    )


def _flag_first_and_repeated(
    sorted_values: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return boolean masks for each value's first occurrence and for values that occur more than once."""
    equals_previous = np.zeros(len(sorted_values) + 1, bool)
    equals_previous[1:-1] = sorted_values[1:] == sorted_values[:-1]
    return ~equals_previous[:-1], equals_previous[:-1] | equals_previous[1:]


def _bucket_for_ids(doc_ids: np.ndarray, buckets: int) -> np.ndarray:
    return (mix64(doc_ids.view(np.uint64)) % buckets).view(np.int64)


def _pack_messages(
    kind: int, buckets: np.ndarray, doc_ids: np.ndarray, payload: np.ndarray
) -> pa.RecordBatch:
    """Pack each run of consecutive entries with the same bucket into one message row."""
    offsets = find_run_offsets(buckets)
    return pa.record_batch(
        {
            "bucket": buckets[offsets[:-1]],
            "kind": np.full(len(offsets) - 1, kind, np.int32),
            "owners": pack_binary(doc_ids, offsets),
            "payload": pack_binary(payload.astype(np.uint32), offsets),
        }
    )


def _unpack_messages(parcels: pa.Table, kind: int) -> tuple[np.ndarray, np.ndarray]:
    messages = parcels.filter(pc.equal(parcels["kind"], kind))
    doc_ids, _ = unpack_binary(messages["owners"].combine_chunks(), np.int64)
    payload, _ = unpack_binary(messages["payload"].combine_chunks(), np.uint32)
    return doc_ids, payload
