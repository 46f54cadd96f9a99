"""Test jump consistent hashing against the published algorithm, and shard assignment invariants."""

import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from starforge.llm import queries
from starforge.llm.sharding import assign_shards, jump_hash, write_shards
from starforge.runtime.frames import literal_rows
from tests.llm.support import make_dataframe, get_physical_plan, read_texts
from tests.support.compare import assert_rows_equal, rows_of


def jump_consistent_hash(key: int, num_shards: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        key = (key * 2862933555777941757 + 1) % 2**64
        shard = next_shard
        next_shard = int((next_shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def test_reference_hash_returns_known_shards():
    assert [jump_consistent_hash(key, 1024) for key in (0, 1, 256)] == [0, 549, 520]


def test_jump_hash_matches_reference(spark):
    rng = random.Random(1)
    shard_counts = (1, 2, 24, 1000, 2**31 - 1)
    keys = [
        0,
        -1,
        2**63 - 1,
        -(2**63),
        *(rng.getrandbits(64) - 2**63 for _ in range(500)),
    ]
    df = literal_rows(spark, zip(keys), "key long")
    shard_columns = [
        jump_hash(F.col("key"), count).alias(f"of_{count}") for count in shard_counts
    ]
    expected = [
        (key, *(jump_consistent_hash(key, count) for count in shard_counts))
        for key in keys
    ]
    assert_rows_equal(df.select("key", *shard_columns), expected)
    with pytest.raises(ValueError, match="positive"):
        jump_hash(F.col("key"), 0)


def test_shards_are_balanced_with_contiguous_slots_and_minimal_reassignment(
    spark, corpus_dir
):
    manifest = queries.shard_manifest(spark, corpus_dir)
    texts = read_texts(corpus_dir)
    rows = manifest.collect()
    slots_by_shard = defaultdict(list)
    assert {row.doc_id: (row.size, row.text_crc32) for row in rows} == {
        doc_id: (len(text.encode()) + 8, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    }
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert sorted(slots_by_shard) == list(range(24)) and len(rows) == len(texts)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(20 < len(slots) < 70 for slots in slots_by_shard.values())
    moved = Counter(row.grown_shard for row in rows if row.grown_shard != row.shard)
    assert list(moved) == [24] and 20 < moved[24] < 70
    assert "Python" not in get_physical_plan(
        manifest
    ) and "SinglePartition" not in get_physical_plan(manifest)


def test_written_shards_preserve_rows_with_null_and_duplicate_keys(spark, tmp_path):
    rows = [
        (None, "a"),
        (None, None),
        (1, "b"),
        (1, "b"),
        *((doc_id, "") for doc_id in range(2, 40)),
    ]
    sharded = assign_shards(make_dataframe(spark, rows), 3)
    write_shards(sharded, str(tmp_path / "shards"))
    written = spark.read.parquet(str(tmp_path / "shards"))
    assert_rows_equal(
        written.select("doc_id", "text", "key"), [(*row, "extra") for row in rows]
    )
    assert written.select("shard", "slot").distinct().count() == len(rows)
    assert written.select("doc_id", "shard").distinct().count() == len(rows) - 2


def test_skewed_key_stays_in_one_shard(spark):
    df = spark.range(30_000).selectExpr(
        "id AS doc_id", "IF(id % 3 = 0, 0, id) AS source"
    )
    sharded = assign_shards(df, 5, key="source")
    assert sharded.filter("source = 0").select("shard").distinct().count() == 1
    slot_stats = sharded.groupBy("shard").agg(
        F.count("*"), F.count_distinct("slot"), F.max("slot") + 1
    )
    assert all(len(set(counts)) == 1 for _, *counts in rows_of(slot_stats))
