"""Tests for BPE encoding and decoding, using the `tokenizers` library as the reference."""

import json
import random
from hashlib import sha256
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starforge.llm import bpe, queries
from starforge.llm.merge_tree import TOKEN_ID_DTYPE, MergeTable
from tests.llm.support import make_dataframe, read_texts
from tests.support.compare import assert_rows_equal

FRAGMENTS = [*"aB1 \n\t'.,(é\xa0 　\x85\x1c漢😀|<", "'s", "'ll", "  ", "<|endoftext|>"]
TEXTS = st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text()


@pytest.fixture(scope="module")
def codec() -> bpe.ByteBpe:
    return bpe.ByteBpe(
        json.loads(Path(bpe.get_default_tokenizer_path()).read_text(encoding="utf-8"))
    )


def encode_texts(codec: bpe.ByteBpe, texts: list[str]) -> list[list[int]]:
    ids, offsets = codec.encode(pa.array(texts, pa.string()))
    assert codec.decode(ids, offsets).to_pylist() == texts
    return [ids[start:stop].tolist() for start, stop in pairwise(offsets)]


def expected_ids(tokenizer, texts: list[str]) -> list[list[int]]:
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]


@pytest.mark.parametrize("companions", [0, 50], ids=["alone", "together"])
def test_merges_leftmost_lowest_rank_pair_first(companions):
    a, b = b"ab"
    table = MergeTable(range(256), {(a, b): 300, (a, a): 301, (301, 300): 302})
    ids = table.encode({b"aaaab", b"aaab", *(b"aaaa%c" % i for i in range(companions))})
    assert np.frombuffer(ids[b"aaaab"], TOKEN_ID_DTYPE).tolist() == [301, a, 300]
    assert np.frombuffer(ids[b"aaab"], TOKEN_ID_DTYPE).tolist() == [302]


@settings(max_examples=400, deadline=None)
@given(texts=st.lists(TEXTS, min_size=1))
def test_token_ids_match_reference_tokenizer(codec, library_tokenizer, texts):
    assert encode_texts(codec, texts) == expected_ids(library_tokenizer, texts)


def test_encodes_long_words_and_new_unicode_characters_with_full_cache(
    codec, library_tokenizer, monkeypatch
):
    monkeypatch.setattr(bpe, "_REMEMBERED_CHUNKS", 0)
    long_word = "".join(random.Random(1).choices("etaoin", k=50_000))
    code_points = [
        *range(0x500, 0x2200),
        *range(0x10D00, 0x11000),
        *range(0x32300, 0x32400),
    ]
    texts = [long_word, "=" * 50_000, " " * 9_999 + "a"]
    texts += [f"a{chr(code_point)}'s 1{chr(code_point)}" for code_point in code_points]
    assert encode_texts(codec, texts) == expected_ids(library_tokenizer, texts)


@settings(deadline=None)
@given(ids=st.lists(st.integers(0, 300) | st.integers(0, 60_000) | st.just(50256)))
def test_decoding_arbitrary_ids_matches_reference_tokenizer(
    codec, library_tokenizer, ids
):
    (text,) = codec.decode(
        np.array(ids, TOKEN_ID_DTYPE), np.array([0, len(ids)])
    ).to_pylist()
    assert text == library_tokenizer.decode(ids, skip_special_tokens=False)


def test_round_trip_query_returns_expected_digests(
    spark, corpus_dir, library_tokenizer
):
    texts = read_texts(corpus_dir)
    all_ids = expected_ids(library_tokenizer, list(texts.values()))
    expected = [
        (
            doc_id,
            len(ids),
            *(sha256(b).hexdigest() for b in (np.array(ids, "<u4"), text.encode())),
        )
        for (doc_id, text), ids in zip(texts.items(), all_ids)
    ]
    assert_rows_equal(queries.token_round_trip(spark, corpus_dir), expected)


def test_edge_case_rows_round_trip_through_stored_token_ids(spark):
    rows = [(None, "no id"), (1, "twice"), (1, "twice"), (2, None), (3, "")]
    encoded_df = bpe.encode_texts(make_dataframe(spark, rows)).selectExpr(
        "doc_id", "nullif(ids, X'') AS ids"
    )
    assert_rows_equal(
        bpe.decode_ids(encoded_df), [(doc_id, text or "") for doc_id, text in rows]
    )


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.broadcast_codec(
            spark,
            str(Path(bpe.get_default_tokenizer_path()).with_name("word_bpe_49k.json")),
        )
