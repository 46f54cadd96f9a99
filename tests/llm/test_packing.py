"""Tests for Karmarkar-Karp differencing and lossless round trips through packed sequences."""

import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from starforge.llm import queries
from starforge.llm.packing import (
    assemble_sequences,
    chunk_documents,
    partition_by_differencing,
    pack_windows,
    assign_chunks_to_sequences,
)
from tests.llm.support import make_dataframe, read_texts
from tests.support.compare import rows_of


def get_partition_token_totals(lengths: list[int], num_partitions: int) -> list[int]:
    return sorted(
        total
        for total, _ in partition_by_differencing(
            lengths, range(len(lengths)), num_partitions
        )
    )


def test_differencing_matches_textbook_examples():
    assert get_partition_token_totals([8, 7, 6, 5, 4], 2) == [14, 16]
    assert get_partition_token_totals([8, 7, 6, 5, 4], 3) == [8, 11, 11]


@given(st.lists(st.integers(1, 1000), min_size=2))
def test_two_way_partition_difference_matches_karmarkar_karp(lengths):
    remaining = sorted(lengths)
    while len(remaining) > 1:
        remaining = sorted([*remaining[:-2], remaining[-1] - remaining[-2]])
    smaller, larger = get_partition_token_totals(lengths, 2)
    assert larger - smaller == remaining[0]


@given(st.lists(st.integers(1, 20)))
def test_each_chunk_is_assigned_to_one_window_within_capacity(lengths):
    windows = pack_windows(lengths, 20)
    assert sorted(sum(windows, [])) == list(range(len(lengths)))
    assert all(0 < sum(lengths[i] for i in window) <= 20 for window in windows)


def test_window_count_increases_until_all_chunks_fit():
    assert len(pack_windows([6] * 10, 10)) == 10
    with pytest.raises(ValueError, match="between 1 and 10"):
        pack_windows([11], 10)


def test_packing_plan_covers_each_token_once_with_little_padding(
    spark, corpus_dir, library_tokenizer
):
    texts = read_texts(corpus_dir)
    chunks = queries.packing_plan(spark, corpus_dir).collect()
    encodings = library_tokenizer.encode_batch(
        list(texts.values()), add_special_tokens=False
    )
    ids_by_doc = {
        doc_id: np.array([*encoding.ids, 0], "<u4")
        for doc_id, encoding in zip(texts, encodings)
    }
    doc_offsets = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        token_ids = ids_by_doc[chunk.doc_id]
        assert (chunk.start, chunk.doc_tokens) == (
            doc_offsets[chunk.doc_id],
            len(token_ids),
        )
        doc_offsets[chunk.doc_id] += chunk.length
        assert chunk.ids_crc32 == zlib.crc32(
            token_ids[chunk.start : doc_offsets[chunk.doc_id]]
        )
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert doc_offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    assert max(sequence_lengths.values()) == 1024 and sum(
        sequence_lengths.values()
    ) > 0.98 * 1024 * len(sequence_lengths)


def test_edge_case_rows_round_trip_through_packed_sequences(spark, library_tokenizer):
    rows = [(i, "word " * i) for i in range(1, 12)]
    rows += [(None, "no id"), (20, None), (21, ""), (22, "twice"), (22, "twice")]
    chunks_df = chunk_documents(make_dataframe(spark, rows), capacity=13, end_id=7)
    assigned_df = assign_chunks_to_sequences(chunks_df, capacity=13, pool_pieces=5)
    assert rows_of(assigned_df) == rows_of(
        assign_chunks_to_sequences(chunks_df.repartition(3), 13, pool_pieces=5)
    )

    actual = {}
    for row in assemble_sequences(assigned_df, capacity=13, pad_id=9).collect():
        ids = np.frombuffer(row.ids, "<u4").tolist()
        padding = 0 if row.n_tokens.bit_count() == 1 else 13 - row.n_tokens
        assert ids[row.n_tokens :] == [9] * padding
        for doc_id, start, stop in zip(
            row.doc_ids, row.offsets, [*row.offsets[1:], row.n_tokens]
        ):
            actual[doc_id] = ids[start:stop]
    encode = library_tokenizer.encode
    assert actual == {
        doc_id: [*encode(text or "").ids, 7] for doc_id, text in rows if doc_id
    }
