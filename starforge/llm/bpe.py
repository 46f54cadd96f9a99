"""Byte-level BPE encoding and decoding of whole corpora.

Token ids are packed into a binary column as little-endian unsigned 32-bit integers, the format
that training data loaders memory-map. Results match the `tokenizers` library.
"""

import json
import os
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from starforge.llm.blocks import (
    build_byte_class,
    to_bytes_list,
    pack_binary,
    iter_text_blocks,
    unpack_binary,
)
from starforge.llm.corpus import text_or_empty
from starforge.llm.merge_tree import TOKEN_ID_DTYPE, MergeTable

# Pre-tokenization pattern that splits text into words. Merges never cross word boundaries.
_WORD_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Bytes that represent themselves in a vocabulary file. The rest map to U+0100 and up.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

_SPACE_BYTES = build_byte_class(rb"\s")
_SPACE_OR_PUNCTUATION_BYTES = build_byte_class(rb"[\s.,:;!?()\"]")
_ALPHANUMERIC_BYTES = build_byte_class(rb"[A-Za-z0-9]")
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_MULTIBYTE_SPACE_BYTES = build_byte_class(rb"[\x80\x81\x9A\xC2]")
# Capacity of the per-worker chunk cache, at about 150 bytes per entry.
_REMEMBERED_CHUNKS = 600_000


class ByteBpe:
    """Byte-level BPE encoder and decoder built from a definition in `tokenizers` format."""

    def __init__(self, definition: dict):
        _check_supported(definition)
        unprintable = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
        char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES}
        char_to_byte |= {chr(256 + i): byte for i, byte in enumerate(unprintable)}
        vocab = definition["model"]["vocab"]
        merges = definition["model"]["merges"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        )
        self._merges = MergeTable(
            [vocab[char] for char in sorted(char_to_byte, key=char_to_byte.get)],
            {(vocab[left], vocab[right]): vocab[left + right] for left, right in pairs},
        )
        added_tokens = {
            token["content"]: token["id"] for token in definition["added_tokens"]
        }
        self._added = {
            text.encode(): id_.to_bytes(4, "little")
            for text, id_ in added_tokens.items()
        }
        longest_first = "|".join(
            map(regex.escape, sorted(added_tokens, key=len, reverse=True))
        )
        self._added_pattern = regex.compile(f"({longest_first or '(?!)'})")
        self._shortest_added = min(map(len, added_tokens), default=0)
        tokens = {id_: text.encode() for text, id_ in added_tokens.items()}
        tokens |= {
            id_: bytes(map(char_to_byte.get, t))
            for t, id_ in vocab.items()
            if id_ not in tokens
        }
        self._tokens = pa.array(
            [tokens.get(id_, b"") for id_ in range(max(tokens) + 2)]
        )
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts into a flat array of token ids and per-text offsets."""
        data, text_offsets = unpack_binary(texts, np.uint8)
        chunk_offsets = _find_chunk_offsets(data, text_offsets)
        chunks = pack_binary(data, chunk_offsets).dictionary_encode()
        encoded = pa.array(
            self._encode_chunks(to_bytes_list(chunks.dictionary)), pa.large_binary()
        )
        ids, id_offsets = unpack_binary(encoded.take(chunks.indices), TOKEN_ID_DTYPE)
        return ids, id_offsets[np.searchsorted(chunk_offsets, text_offsets)]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each id sequence to text. Unknown ids are skipped; invalid UTF-8 becomes U+FFFD."""
        tokens = self._tokens.take(np.minimum(ids, len(self._tokens) - 1))
        data, token_offsets = unpack_binary(tokens, np.uint8)
        texts = to_bytes_list(pack_binary(data, token_offsets[offsets]))
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def _encode_chunks(self, chunks: list[bytes]) -> list[bytes]:
        if len(self._known) > _REMEMBERED_CHUNKS:
            # Frequent chunks are cached early, so evict the newest entries down to 75% of capacity.
            while 4 * len(self._known) > 3 * _REMEMBERED_CHUNKS:
                self._known.popitem()
        encoded = list(map(self._known.get, chunks))
        cache_misses = {
            i: self._words(chunks[i]) for i, ids in enumerate(encoded) if ids is None
        }
        ids_by_word = self._merges.encode(
            {word for words in cache_misses.values() for word in words}
        )
        ids_by_word.update(self._added)
        for i, words in cache_misses.items():
            encoded[i] = self._known[chunks[i]] = b"".join(
                [ids_by_word[word] for word in words]
            )
        return encoded

    def _words(self, chunk: bytes) -> list[bytes]:
        """Split a chunk into added tokens and the words between them."""
        text = chunk.decode(errors="replace")
        parts = (
            self._added_pattern.split(text)
            if len(text) >= self._shortest_added
            else [text]
        )
        if len(parts) == 1 and text.removeprefix(" ").isalpha():
            return [chunk]
        word_lists = (
            [part] if i % 2 else _split_words(part) for i, part in enumerate(parts)
        )
        return [word.encode() for words in word_lists for word in words]


def get_default_tokenizer_path() -> str:
    """Return the path of the 50k byte-level vocabulary under `TOKENIZER_DIR`."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def broadcast_codec(
    spark: SparkSession, tokenizer: str | None = None
) -> Callable[[], ByteBpe]:
    """Broadcast a tokenizer file and return a function that tasks call for their worker's codec."""
    definition = Path(tokenizer or get_default_tokenizer_path()).read_text(
        encoding="utf-8"
    )
    _check_supported(json.loads(definition))
    broadcast = spark.sparkContext.broadcast({"definition": definition})

    def get_codec() -> ByteBpe:
        # Workers reuse broadcast values across tasks, which also preserves the chunk cache.
        if "codec" not in broadcast.value:
            broadcast.value["codec"] = ByteBpe(
                json.loads(broadcast.value["definition"])
            )
        return broadcast.value["codec"]

    return get_codec


def encode_texts(
    documents: DataFrame, tokenizer: str | None = None, *, round_trip: bool = False
) -> DataFrame:
    """Tokenize each full text without a shuffle, returning `doc_id`, `n_tokens` and packed `ids`.

    Special tokens are not inserted, but any that appear literally in a text are encoded to their
    ids. With `round_trip`, the ids are also decoded into `decoded` in the same pass. Null text is
    treated as empty and has no tokens. Each input row produces one output row regardless of its
    id; other columns are ignored.
    """
    get_codec = broadcast_codec(documents.sparkSession, tokenizer)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            ids, offsets = get_codec().encode(block["text"])
            packed_ids = pack_binary(ids, offsets)
            columns = {
                "doc_id": block["doc_id"],
                "n_tokens": np.diff(offsets),
                "ids": packed_ids,
            }
            if round_trip:
                columns["decoded"] = get_codec().decode(ids, offsets)
            yield pa.record_batch(columns)

    schema = "doc_id long, n_tokens long, ids binary" + (
        ", decoded string" if round_trip else ""
    )
    texts = documents.select(F.col("doc_id").cast("long"), text_or_empty())
    return texts.mapInArrow(encode_batches, schema)


def decode_ids(encoded: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Decode each row's packed `ids`, returning `doc_id` and `text`. Null ids produce empty text."""
    get_codec = broadcast_codec(encoded.sparkSession, tokenizer)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            texts = get_codec().decode(*unpack_binary(block["text"], TOKEN_ID_DTYPE))
            yield pa.record_batch({"doc_id": block["doc_id"], "text": texts})

    packed_ids = encoded.selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(ids, X'') AS text"
    )
    return packed_ids.mapInArrow(decode_batches, "doc_id long, text string")


def _find_chunk_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Find guaranteed word boundaries, so that a chunk encodes to the same ids in any context.

    Boundaries fall before ASCII whitespace that does not follow other whitespace, and before common
    punctuation that follows an ASCII letter or digit. Added tokens must not contain these
    whitespace or punctuation characters.
    """

    def in_class(values: np.ndarray, byte_class: bytes) -> np.ndarray:
        return np.frombuffer(values.tobytes().translate(byte_class), bool)

    candidates = np.flatnonzero(in_class(data[2:], _SPACE_OR_PUNCTUATION_BYTES)) + 2
    prev_bytes = data[candidates - 1]
    after_space = in_class(prev_bytes, _SPACE_BYTES) | (prev_bytes >= 0x80) & in_class(
        data[candidates - 2], _MULTIBYTE_SPACE_BYTES
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates] = (
        in_class(prev_bytes, _ALPHANUMERIC_BYTES)
        | in_class(data[candidates], _SPACE_BYTES) & ~after_space
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _split_words(text: str) -> list[str]:
    if text.strip().isprintable():
        return _WORD_PATTERN.findall(text)
    # Defer to `tokenizers`: whether a recently assigned character is a letter depends on the
    # Unicode version in use.
    spans = ByteLevel(add_prefix_space=False).pre_tokenize_str(text)
    return [text[start:stop] for _, (start, stop) in spans]


def _check_supported(definition: dict) -> None:
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        model["type"] != "BPE"
        or any(model.get(option) for option in unsupported_options)
        or definition["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
    ):
        raise ValueError("only plain byte-level BPE without a normalizer is supported")
    for token in definition["added_tokens"]:
        has_match_options = token["lstrip"] or token["rstrip"] or token["single_word"]
        if has_match_options or any(
            token["content"].encode().translate(_SPACE_OR_PUNCTUATION_BYTES)
        ):
            raise ValueError(f"the added token {token['content']!r} is not supported")
