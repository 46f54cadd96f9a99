"""Tests for deduplication by ID, Bloom-filtered joins, word hashing and queries on empty input."""

import re

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from starforge.llm import blocks, corpus, queries
from starforge.llm.bpe import encode_texts
from starforge.llm.html.extraction import extract_text
from starforge.llm.licenses import scan_licenses
from starforge.runtime.scratch import materialize
from tests.llm.support import make_dataframe, write_documents
from tests.support.compare import rows_of

DOCUMENT_QUERIES = [
    queries.near_duplicates,
    queries.shard_manifest,
    queries.packing_plan,
    queries.repeated_lines,
    queries.quality_verdicts,
    queries.token_round_trip,
    queries.exact_duplicates,
    queries.license_labels,
]


@pytest.mark.parametrize("word_bits", [1, 20], ids=["saturated", "sparse"])
def test_deduplicate_by_id_is_unaffected_by_bloom_filter_false_positives(
    spark, monkeypatch, word_bits
):
    monkeypatch.setattr(corpus, "_SIEVE_WORD_BITS", word_bits)
    rows = [(i, "first") for i in range(600)] + [
        (i, "second") for i in range(0, 600, 7)
    ]
    deduplicated_df = corpus.deduplicate_by_id(make_dataframe(spark, rows))
    assert rows_of(deduplicated_df, "doc_id", "text") == sorted(dict(rows).items())


def test_deduplicate_by_id_drops_null_ids_and_keeps_max_text(spark):
    rows = [
        (None, "lost"),
        (1, "a"),
        (1, "b"),
        (1, None),
        (2, None),
        (2, None),
        (3, "c"),
    ]
    documents_df = make_dataframe(spark, rows)
    deduplicated_df = corpus.deduplicate_by_id(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert rows_of(deduplicated_df, "doc_id", "text") == [(1, "b"), (2, None), (3, "c")]


@pytest.mark.parametrize("word_bits", [1, 20], ids=["saturated", "sparse"])
def test_sparse_joins_match_regular_joins(spark, monkeypatch, word_bits):
    monkeypatch.setattr(corpus, "_SIEVE_WORD_BITS", word_bits)
    df = make_dataframe(
        spark, [(i, "text") for i in range(600)], "doc_id int, text string"
    )
    lookup_df = materialize(
        spark.range(0, 900, 7).selectExpr("id AS doc_id", "-id AS mark")
    )
    expected = [(i, None if i % 7 else -i) for i in range(600)]
    assert (
        rows_of(corpus.left_join_sparse(df, lookup_df, ["doc_id"]), "doc_id", "mark")
        == expected
    )
    assert (
        rows_of(corpus.inner_join_sparse(df, lookup_df, ["doc_id"]), "doc_id", "mark")
        == expected[::7]
    )
    unmatched_df = corpus.exclude_documents(df, lookup_df)
    assert unmatched_df.columns == df.columns
    assert rows_of(unmatched_df, "doc_id") == [(i,) for i in range(600) if i % 7]


@given(st.lists(st.text("aAbé \n\0", max_size=60), min_size=1))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    words_per_doc = [re.findall(rb"\S+", text.encode().lower()) for text in texts]
    hashes, counts = blocks.hash_words(pa.array(texts), blocks.build_byte_class(rb"\S"))
    assert counts.tolist() == [len(words) for words in words_per_doc]
    pairs = set(zip(sum(words_per_doc, []), hashes.tolist(), strict=True))
    assert len(pairs) == len({word for word, _ in pairs}) == len(set(hashes.tolist()))


def test_blocks_are_bounded_and_do_not_split_texts():
    texts = ["x" * (5 << 20), *[""] * 100_000, "y"]
    text_blocks = list(blocks.iter_text_blocks([pa.record_batch({"text": texts})]))
    assert max(map(len, text_blocks)) < 1 << 16
    assert pa.Table.from_batches(text_blocks)["text"].to_pylist() == texts


def test_invalid_utf8_does_not_fail_tasks(spark):
    # Deliberately corrupted for the test.
    corrupt_df = spark.sql(
        "SELECT 1L AS doc_id, concat('MIT license ', string(X'FF')) AS text"
    )
    expected = [("MIT license \N{REPLACEMENT CHARACTER}",)]
    assert rows_of(encode_texts(corrupt_df, round_trip=True), "decoded") == expected
    assert rows_of(extract_text(corrupt_df.toDF("page_id", "html")), "text") == expected
    assert rows_of(scan_licenses(corrupt_df), "n_words", "matches.label") == [
        (3, ["mit"])
    ]


@pytest.mark.parametrize("query", DOCUMENT_QUERIES)
def test_empty_corpus_returns_no_rows(spark, tmp_path, query):
    assert rows_of(query(spark, write_documents(tmp_path, []))) == []
