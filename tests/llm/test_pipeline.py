"""Tests for the corpus pipeline, running each stage on the previous stage's output."""

import random

import pytest

import corpus_pipeline
from starforge.runtime.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_dataframe,
    random_sentences,
    write_documents,
)
from tests.support.compare import rows_of

FILTER_STAGES = [stage for _, stage in corpus_pipeline.STAGES[:-1]]


def test_each_stage_drops_only_expected_documents(spark):
    rng = random.Random(1)
    clean_texts = [random_sentences(rng, 20) for _ in range(40)] + [
        random_sentences(rng, 3000)
    ]
    injected_texts = {
        # Deliberately corrupted for the test.
        50: clean_texts[0].upper().replace(" ", "!!! "),
        51: "Too short.",
        60: clean_texts[1],
        70: f"{clean_texts[2]} One more sentence.",
        71: f"An opening. {clean_texts[40]}",
    }
    documents_df = make_dataframe(
        spark, [*enumerate(clean_texts), *injected_texts.items()]
    )
    columns = documents_df.columns
    remaining_ids = {*range(41), *injected_texts}
    for stage, dropped_ids in zip(
        FILTER_STAGES, [{50, 51}, {1}, {70, 71}], strict=True
    ):
        documents_df = materialize(stage(spark, documents_df, ""))
        remaining_ids = remaining_ids - dropped_ids
        assert documents_df.columns == columns and rows_of(
            documents_df, "doc_id"
        ) == sorted(zip(remaining_ids))
    chunks_df = corpus_pipeline.pack_sequences(spark, documents_df, "")
    assert rows_of(chunks_df.filter("start = 0"), "doc_id") == sorted(
        zip(remaining_ids)
    )
    assert chunks_df.filter("octet_length(ids) != 4 * length").isEmpty()


@pytest.mark.parametrize("stage", FILTER_STAGES)
def test_filter_stage_returns_unmodified_rows_with_unique_ids(spark, stage):
    valid_text = random_sentences(random.Random(2), 20)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, valid_text),
        (99, valid_text),
        (99, valid_text),
        (99, None),
    ]
    output_rows = rows_of(
        stage(spark, make_dataframe(spark, rows), ""), "doc_id", "text"
    )
    assert set(output_rows) <= set(rows) and len(dict(output_rows)) == len(output_rows)
    assert dict(output_rows)[99] == valid_text and None not in dict(output_rows)


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    assert rows_of(corpus_pipeline.run(spark, write_documents(tmp_path, []))) == []
