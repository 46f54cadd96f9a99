"""Tests for streaming deduplication: state across restarts, hash collisions and crash recovery."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starforge.llm import queries
from starforge.llm.exact_dedup import ExactDeduplicator, duplicate_groups
from tests.llm.support import make_dataframe, run_sql_query
from tests.support.compare import assert_rows_equal, rows_of


@pytest.fixture
def source(tmp_path) -> Path:
    source_dir = tmp_path / "new texts"
    source_dir.mkdir()
    return source_dir


def write_source_file(source: Path, name: str, rows: list[tuple]) -> None:
    ids, texts = zip(*rows)
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    pq.write_table(pa.table(columns), source / f"{name}.parquet")


def test_query_matches_reference_sql(spark, corpus_dir):
    expected = run_sql_query(corpus_dir, "exact_duplicates")
    assert_rows_equal(queries.exact_duplicates(spark, corpus_dir), expected)


def test_state_persists_across_restarts_and_hash_collisions_do_not_merge_groups(
    spark, source, tmp_path
):
    def length_digest(text):
        return F.length(text).cast("string").cast("binary")

    rng = random.Random(1)
    original_conf = spark.conf.getAll
    ids = rng.sample(range(-50, 50), 60)
    rows = [
        (doc_id, rng.choice([None, "", "a", "b", "A", "ab", "a ", "ba"]))
        for doc_id in ids
    ]
    for batch_id in range(3):
        write_source_file(
            source, str(batch_id), [*rows[batch_id::3], rows[0], (None, "a")]
        )
        job = ExactDeduplicator(
            spark, str(source), str(tmp_path / "job"), digest=length_digest
        )
        job.catch_up()

    texts = {doc_id: text or "" for doc_id, text in rows}
    groups = {
        doc_id: [other_id for other_id in texts if texts[other_id] == texts[doc_id]]
        for doc_id in texts
    }
    expected = [
        (doc_id, max(group), len(group), doc_id == max(group))
        for doc_id, group in groups.items()
    ]
    assert_rows_equal(job.groups().drop("digest"), expected)
    first_ids = rows_of(job.ledger().select("first_id").distinct())
    assert len(first_ids) == 3 and all(
        first_id in ids[::3] for (first_id,) in first_ids
    )
    assert (
        list((tmp_path / "job").rglob("*.sst")) and spark.conf.getAll == original_conf
    )


def test_batch_replay_after_crash_is_idempotent(spark, source, tmp_path, monkeypatch):
    original_record = ExactDeduplicator._record

    def record_then_crash(*args):
        original_record(*args)
        raise ConnectionError("lost before the checkpoint")

    write_source_file(source, "first", [(1, "same"), (2, "same"), (3, "other")])
    job = ExactDeduplicator(spark, str(source), str(tmp_path / "job"))
    with monkeypatch.context() as patch, pytest.raises(Exception, match="lost before"):
        patch.setattr(ExactDeduplicator, "_record", record_then_crash)
        job.catch_up()
    job.catch_up()
    assert rows_of(job.groups(), "keep_id", "group_size") == [(2, 2), (2, 2), (3, 1)]


def test_fails_when_state_references_text_removed_from_source(spark, source, tmp_path):
    job = ExactDeduplicator(spark, str(source), str(tmp_path / "job"))
    write_source_file(source, "first", [(1, "one"), (2, "two")])
    job.catch_up()
    write_source_file(source, "first", [(1, "one")])
    write_source_file(source, "second", [(3, "two")])
    with pytest.raises(Exception, match="have changed since"):
        job.catch_up()


def test_duplicate_groups_handles_nulls_and_duplicate_ids(spark):
    rows = [(1, None), (2, ""), (3, "b"), (3, "b"), (3, "a"), (4, "a"), (None, "b")]
    groups_df = duplicate_groups(make_dataframe(spark, rows)).drop("digest")
    assert rows_of(groups_df) == [
        (1, 2, 2, False),
        (2, 2, 2, True),
        (3, 3, 1, True),
        (4, 4, 1, True),
    ]
