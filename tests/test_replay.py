"""Tests for the number of state store partitions a replay uses."""

from types import SimpleNamespace

from starforge.sources import tables
from starforge.streaming.feed import replay


def test_high_shuffle_partition_count_does_not_inflate_state_partitions(
    spark, configure
):
    configure({"spark.sql.shuffle.partitions": "2000"})
    cores = spark.sparkContext.defaultParallelism
    feeds = []
    source = SimpleNamespace(spark=spark, states=lambda _: spark.range(cores * 100_000))

    def start_stub_query(feed):
        feeds.append(feed)
        return SimpleNamespace(awaitTermination=lambda: None)

    replay(source, [tables.ORDERS], start_stub_query)
    assert [feed.state_partitions for feed in feeds] == [cores] * 3
