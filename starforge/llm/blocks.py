"""NumPy and Arrow helpers for tasks that process text in blocks."""

import re
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BLOCK_BYTES = 2 << 20
# Per-row overhead added to each text's size, which keeps a block under 2 ** 16 rows.
ROW_BYTES = 64
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def iter_text_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into blocks of about 2 MB of `text`, which must be non-null."""
    for batch in batches:
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy() + ROW_BYTES
        )
        for start, stop in pairwise(find_run_offsets(cumulative_bytes // _BLOCK_BYTES)):
            yield batch.slice(start, stop - start)


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, plus the final end offset."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, plus the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_within_segments(lengths: np.ndarray) -> np.ndarray:
    """Return each element's 0-based index within its segment."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Split `values` at `offsets` and pack each segment's raw bytes into an Arrow binary array."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data_buffer = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data_buffer]
    )


def unpack_binary(
    array: pa.Array, dtype: np.typing.DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack an Arrow binary or string array into flat `dtype` values and per-row offsets."""
    array = array.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = array.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(array) + 1, 8 * array.offset)
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


def to_bytes_list(array: pa.Array) -> list[bytes]:
    """Convert a binary or string array to Python bytes, several times faster than `to_pylist`."""
    return array.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


def build_byte_class(pattern: bytes) -> bytes:
    """Build a `bytes.translate` table that maps bytes matching `pattern` to 1 and others to 0."""
    return bytes(bool(re.fullmatch(pattern, bytes([byte]))) for byte in range(256))


def count_words(texts: pa.Array, word_bytes: bytes) -> np.ndarray:
    """Count the words in each text.

    A word is a run of bytes in `word_bytes`, a `build_byte_class` table that must exclude space.
    """
    return _find_words(texts, word_bytes)[-1]


def hash_words(texts: pa.Array, word_bytes: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each ASCII-lowercased word, and the word count of each text."""
    joined, starts, ends, counts = _find_words(texts, word_bytes)
    # Read each word eight bytes at a time, shifting out any bytes read past its end.
    num_reads = (ends - starts + 7) >> 3
    read_offsets = np.repeat(starts, num_reads) + 8 * positions_within_segments(
        num_reads
    )
    remaining = (np.repeat(ends, num_reads) - read_offsets).view(np.uint64)
    values = np.ndarray(len(joined) - 7, "<u8", joined, strides=(1,))[read_offsets]
    values <<= 64 - 8 * np.minimum(remaining, 8)
    return (
        np.add.reduceat(
            mix64(values + remaining * _ODD_MULTIPLIER),
            lengths_to_offsets(num_reads)[:-1],
        ),
        counts,
    )


def rolling_hashes(word_hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return a 64-bit hash of each full sliding window of `window_size` word hashes."""
    num_windows = max(len(word_hashes) - window_size + 1, 0)
    hashes = np.full(num_windows, window_size, np.uint64)
    for offset in range(window_size):
        hashes *= _ODD_MULTIPLIER
        hashes += word_hashes[offset : offset + num_windows]
    return mix64(hashes)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def _find_words(
    texts: pa.Array, word_bytes: bytes
) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """Return the lowercased, space-joined texts, word start and end offsets, and words per text."""
    raw_texts = to_bytes_list(texts)
    joined = b" ".join([b"", *raw_texts, b" " * 8]).lower()
    in_word = np.frombuffer(joined.translate(word_bytes), bool)
    starts, ends = (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T
    counts = np.diff(
        np.searchsorted(
            starts, lengths_to_offsets([len(text) + 1 for text in raw_texts])
        )
    )
    return joined, starts, ends, counts
