"""Tests for line deduplication against reference SQL and across partition and batch boundaries."""

import random

from starforge.llm import queries
from starforge.llm.line_dedup import apply_bitmaps, line_bitmaps
from tests.llm.support import make_dataframe, run_sql_query, write_documents
from tests.support.compare import assert_rows_equal, rows_of


def test_query_matches_reference_sql(spark, corpus_dir):
    assert_rows_equal(
        queries.repeated_lines(spark, corpus_dir),
        run_sql_query(corpus_dir, "repeated_lines"),
    )


def test_deduplicates_frequent_lines_across_partitions_and_batches(
    spark, tmp_path, configure
):
    configure(
        {
            "spark.sql.shuffle.partitions": "37",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        }
    )
    rng = random.Random(1)
    lines = [f"the line number {i}" for i in range(60)]
    weights = [1 / (i + 1) ** 2 for i in range(60)]
    texts = ["\n".join([lines[0]] * 300)]
    texts += [
        "\n".join(rng.choices(lines, weights, k=rng.randint(1, 9))) for _ in range(300)
    ]
    data_dir = write_documents(tmp_path, texts)
    assert_rows_equal(
        queries.repeated_lines(spark, data_dir),
        run_sql_query(data_dir, "repeated_lines"),
    )


def test_bitmaps_are_run_length_encoded_and_edge_case_rows_are_handled(spark):
    footer, short_line = "Ten chars!", "é" * 9
    rows = [
        (1, f"{footer}\n{short_line}\n{footer}"),
        (2, f"own\n{short_line}\n {footer.upper()}\r\nend"),
    ]
    documents_df = make_dataframe(
        spark, [*rows, (3, footer), (3, footer), (4, None), (None, footer)]
    )
    bitmaps_df = line_bitmaps(documents_df)
    assert rows_of(bitmaps_df, "doc_id", "keep.start", "keep.length") == [
        (1, [0], [3]),
        (2, [0, 3], [2, 1]),
        (3, [], []),
        (4, [0], [1]),
    ]
    assert rows_of(apply_bitmaps(documents_df, bitmaps_df)) == [
        (1, 3, 0, rows[0][1]),
        (2, 4, 1, f"own\n{short_line}\nend"),
        (3, 1, 1, ""),
        (4, 1, 0, ""),
    ]
