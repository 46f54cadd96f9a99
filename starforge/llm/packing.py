"""Pack tokenized documents into training sequences using Karmarkar-Karp differencing.

A document is split only if it exceeds the sequence length. Chunks are hash-partitioned into pools
of a few thousand, regardless of corpus size, and each pool is packed independently.
"""

import heapq
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.blocks import (
    lengths_to_offsets,
    pack_binary,
    positions_within_segments,
    iter_text_blocks,
)
from starforge.llm.bpe import broadcast_codec
from starforge.llm.corpus import select_document_texts
from starforge.llm.merge_tree import TOKEN_ID_DTYPE
from starforge.runtime.scratch import land
from starforge.runtime.session import shuffle_partitions

SEQUENCE_TOKENS = 1024
# A window that fits with at most this fraction of its capacity unused is not repacked.
_SLACK = 1 / 256
# The last 1/N of a long document's remainder becomes a small chunk used to fill gaps.
_FILLER_SHARE = 8

# A window's token count and chunk indices.
Window = tuple[int, list[int]]


def chunk_documents(
    documents: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    tokenizer: str | None = None,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split it if it exceeds `capacity` tokens.

    Long documents are split every `capacity` tokens and before the last eighth of the remainder.
    Returns `doc_id`, `start` (the chunk's token offset in the document), `length`, `doc_tokens` and
    the packed `ids`. Null or empty text produces one chunk containing only `end_id`. Null and
    duplicate document ids are handled by `corpus.deduplicate_by_id`. Other columns are ignored.
    """
    get_codec = broadcast_codec(documents.sparkSession, tokenizer)

    def tokenize_and_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            token_ids, doc_offsets = get_codec().encode(block["text"])
            token_counts = np.diff(doc_offsets) + 1
            chunk_counts, starts, lengths = _compute_chunk_spans(token_counts, capacity)
            yield pa.record_batch(
                {
                    "doc_id": np.repeat(block["doc_id"].to_numpy(), chunk_counts),
                    "start": starts,
                    "length": lengths,
                    "doc_tokens": np.repeat(token_counts, chunk_counts),
                    "ids": pack_binary(
                        np.insert(token_ids, doc_offsets[1:], end_id),
                        lengths_to_offsets(lengths),
                    ),
                }
            )

    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return select_document_texts(documents).mapInArrow(tokenize_and_chunk, schema)


def assign_chunks_to_sequences(
    chunks: DataFrame, capacity: int = SEQUENCE_TOKENS, pool_pieces: int = 4096
) -> DataFrame:
    """Assign a `sequence_id` and `offset` to each chunk from `chunk_documents`.

    Chunks in a sequence are contiguous from offset 0. All other columns are preserved, so drop
    `ids` first if only the packing plan is needed. Length ties are broken by `doc_id` and `start`,
    so the result is independent of input partitioning. Sequence ids are unique but not consecutive.
    Empty input returns no rows.
    """
    staged = land(chunks.drop("sequence_id", "offset"))
    n_pools = staged.count // pool_pieces + 1

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        lengths = pool["length"].to_numpy()
        windows = pack_windows(lengths.tolist(), capacity)
        chunk_order = np.concatenate(windows)
        chunk_counts = [len(window) for window in windows]
        pool_offsets = lengths_to_offsets(lengths[chunk_order])
        offsets = pool_offsets[:-1] - np.repeat(
            pool_offsets[lengths_to_offsets(chunk_counts)[:-1]], chunk_counts
        )
        sequence_ids = pool["sequence_id"][0].as_py() + n_pools * np.arange(
            len(windows)
        )
        return (
            pool.take(chunk_order)
            .drop_columns("sequence_id")
            .append_column(
                "sequence_id", pa.array(np.repeat(sequence_ids, chunk_counts))
            )
            .append_column("offset", pa.array(offsets))
        )

    # Each pool is keyed by the id of its first sequence.
    pooled = staged.rows.withColumn(
        "sequence_id", F.pmod(F.xxhash64("doc_id", "start"), n_pools)
    )
    schema = pooled.withColumn("offset", F.col("length")).schema.toNullable()
    repartitioned = pooled.repartition(
        shuffle_partitions(chunks.sparkSession), "sequence_id"
    )
    return repartitioned.groupBy("sequence_id").applyInArrow(pack_pool, schema)


def assemble_sequences(
    assigned_chunks: DataFrame, capacity: int = SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Concatenate chunks into one row per sequence with `n_tokens`, `doc_ids`, `offsets` and `ids`.

    The packed `ids` are padded to `capacity`, unless `n_tokens` is a power of two.
    """
    pad_hex = np.array(pad_id, TOKEN_ID_DTYPE).tobytes().hex()
    sequences = assigned_chunks.groupBy("sequence_id").agg(
        F.expr("sum(length) AS n_tokens"),
        F.expr("sort_array(collect_list(struct(`offset`, doc_id, ids))) AS pieces"),
    )
    return sequences.selectExpr(
        "sequence_id",
        "n_tokens",
        "pieces.doc_id AS doc_ids",
        "pieces.`offset` AS offsets",
        f"""rpad(aggregate(pieces.ids, X'', (head, ids) -> concat(head, ids)),
            int({TOKEN_ID_DTYPE.itemsize} * IF(bit_count(n_tokens) = 1, n_tokens, {capacity})),
            X'{pad_hex}') AS ids""",
    )


def pack_windows(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Bin-pack chunks into windows of at most `capacity` tokens, returned as chunk index lists.

    Differencing starts with the lower bound on the window count. While any window exceeds capacity,
    full windows are finalized and the remaining chunks are repacked with one additional window.
    """
    if not all(0 < length <= capacity for length in lengths):
        raise ValueError(f"every piece must have between 1 and {capacity} tokens")
    full_windows = [[idx] for idx, length in enumerate(lengths) if length == capacity]
    pending_chunks = [idx for idx, length in enumerate(lengths) if length < capacity]
    n_windows = -(-sum(lengths) // capacity)
    while pending_chunks:
        windows = partition_by_differencing(
            lengths, pending_chunks, n_windows - len(full_windows)
        )
        if all(n_tokens <= capacity for n_tokens, _ in windows):
            return full_windows + [chunk_indices for _, chunk_indices in windows]
        pending_chunks = []
        for n_tokens, chunk_indices in windows:
            if capacity * (1 - _SLACK) <= n_tokens <= capacity:
                full_windows.append(chunk_indices)
            else:
                pending_chunks += chunk_indices
        n_windows += 1
    return full_windows


def partition_by_differencing(
    lengths: Sequence[int], chunk_indices: Sequence[int], n_windows: int
) -> list[Window]:
    """Partition chunks into `n_windows` balanced windows using the largest differencing method.

    Each chunk starts as its own partition. The two partitions with the largest difference between
    maximum and minimum window size are merged, pairing the largest windows of one with the smallest
    of the other, until one remains. Each partition is a heap of its non-empty windows, and the
    smaller heap is merged into the larger, so the cost does not grow with `n_windows`.
    """
    queue = [
        (-lengths[idx], idx, lengths[idx], [(lengths[idx], [idx])])
        for idx in chunk_indices
    ]
    heapq.heapify(queue)
    while len(queue) > 1:
        _, tie_breaker, max_tokens, windows = heapq.heappop(queue)
        _, _, other_max_tokens, other_windows = heapq.heappop(queue)
        if len(windows) < len(other_windows):
            windows, other_windows = other_windows, windows
        other_windows.sort(reverse=True)
        for idx in range(n_windows - len(windows), len(other_windows)):
            n_tokens, window_chunks = heapq.heappop(windows)
            other_windows[idx] = (
                n_tokens + other_windows[idx][0],
                window_chunks + other_windows[idx][1],
            )
        for window in other_windows:
            heapq.heappush(windows, window)
        max_tokens = max(max_tokens, other_max_tokens, max(other_windows)[0])
        min_tokens = windows[0][0] if len(windows) == n_windows else 0
        heapq.heappush(
            queue, (min_tokens - max_tokens, tie_breaker, max_tokens, windows)
        )
    return queue[0][-1]


def _compute_chunk_spans(
    token_counts: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the chunk count per document, and the start offset and length of each chunk."""
    filler_lengths = np.where(
        token_counts > capacity, token_counts % capacity // _FILLER_SHARE, 0
    )
    chunk_counts = -(-token_counts // capacity) + (filler_lengths > 0)
    starts = np.minimum(
        positions_within_segments(chunk_counts) * capacity,
        np.repeat(token_counts - filler_lengths, chunk_counts),
    )
    doc_offsets = lengths_to_offsets(token_counts)
    return (
        chunk_counts,
        starts,
        np.diff(
            np.repeat(doc_offsets[:-1], chunk_counts) + starts, append=doc_offsets[-1]
        ),
    )
