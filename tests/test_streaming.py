"""Streaming tests for late-arriving data, replayed batches and restarts."""

from datetime import date, datetime
from pathlib import Path

import pytest
from starforge.cleaning.catalog import flatten_categories
from starforge.operators.history import MIN_EFFECTIVE_DATE
from starforge.plans.backfill import backfill
from starforge.plans.star import StoredStar
from starforge.sources import tables
from starforge.sources.polled import PolledSource
from starforge.streaming import activity, orders, sink
from starforge.streaming.feed import Feed
from starforge.streaming.replays import stream_order_assembly
from starforge.streaming.star import start_product_versions
from starforge.warehouse.schema import (
    DIM_PRODUCT,
    DIMENSIONS,
    FACT_REVIEW,
    REJECTED_ROWS,
)
from tests.support.compare import rows_of
from tests.support.model import FACTS
from tests.support.shop import Shop


def march_timestamp(day: int) -> datetime:
    return datetime(2026, 3, day, 12)


def test_late_arriving_update_corrects_scd2_history_and_rekeys_facts(
    spark, tmp_path, warehouse
):
    shop = Shop.with_one_of_each().add(
        tables.PRODUCTS, current_price=12, polled_at=march_timestamp(9)
    )
    shop.add(tables.REVIEWS, id=2, order_item_id=2, created_at=march_timestamp(6))
    shop.add(tables.REVIEWS, id=3, order_item_id=3, created_at=march_timestamp(10))
    source = PolledSource(spark, shop.write(tmp_path))
    categories_df = flatten_categories(source.current(tables.CATEGORIES))

    def run_stream_and_get_keys() -> dict:
        start_product_versions(
            Feed(spark, source.folder), warehouse, categories_df
        ).awaitTermination()
        return dict(
            rows_of(warehouse.read(DIM_PRODUCT), "effective_from", "product_key")
        )

    before = run_stream_and_get_keys()
    backfill(source, warehouse, [FACT_REVIEW])
    Shop().add(tables.PRODUCTS, current_price=12, polled_at=march_timestamp(5)).write(
        tmp_path, "late"
    )
    after = run_stream_and_get_keys()

    corrected_date = date(2026, 3, 5)
    assert (list(before), list(after)) == (
        [MIN_EFFECTIVE_DATE, date(2026, 3, 9)],
        [MIN_EFFECTIVE_DATE, corrected_date],
    )
    assert after[MIN_EFFECTIVE_DATE] == before[MIN_EFFECTIVE_DATE] and after[
        corrected_date
    ] > max(before.values())
    reviews_df = StoredStar(warehouse.snapshot()).fact(
        FACT_REVIEW, "review_id", "effective_from"
    )
    assert rows_of(reviews_df) == [
        (1, MIN_EFFECTIVE_DATE),
        (2, corrected_date),
        (3, corrected_date),
    ]


def test_batch_replayed_after_crash_is_written_exactly_once(
    spark, tmp_path, warehouse, monkeypatch
):
    source = PolledSource(spark, Shop.with_one_of_each().write(tmp_path))
    original_apply_once = sink.apply_once

    def publish_then_crash(*args):
        original_apply_once(*args)
        raise ConnectionError("lost before the checkpoint")

    def run_stream():
        feed = Feed(spark, source.folder)
        orders.start_payment_quarantine(feed, warehouse, source).awaitTermination()

    with monkeypatch.context() as patch, pytest.raises(Exception, match="lost before"):
        patch.setattr(sink, "apply_once", publish_then_crash)
        run_stream()
    Shop().add(tables.PAYMENTS).add(tables.PAYMENTS, id=2, amount="n/a").write(
        tmp_path, "later"
    )
    run_stream()

    assert rows_of(warehouse.read(orders.CLEAN_PAYMENTS), "payment_id") == [(1,)]
    quarantined_df = warehouse.read(orders.QUARANTINED_PAYMENTS)
    assert rows_of(quarantined_df, "rule_name", "reason") == [
        ("type_cast", "the amount reads 'n/a'")
    ]
    query_id = warehouse.snapshot().state["stream:payment_quarantine"].partition("/")[0]
    checkpoint_dir = Path(warehouse.location, "checkpoints", "payment_quarantine")
    assert query_id in (checkpoint_dir / "metadata").read_text()


def test_running_query_updates_status_totals_and_ignores_stale_records(
    spark, tmp_path, warehouse
):
    feed = Feed(spark, Shop().write(tmp_path), interval="100 milliseconds")
    status_updates = [
        (2, "Pending"),
        (5, "Delivered"),
        (3, "Shipped"),
        (5, "Delivered"),
    ]
    query = orders.start_order_status_totals(feed, warehouse)
    observed_totals = []
    try:
        for batch_index, (day, status) in enumerate(status_updates):
            staging_dir = tmp_path / "staged"
            shop = Shop().add(
                tables.ORDERS, status=status, polled_at=march_timestamp(day)
            )
            shop.write(staging_dir, str(batch_index))
            relative_path = Path("shop_orders.parquet", f"{batch_index}.parquet")
            (tmp_path / relative_path).hardlink_to(staging_dir / relative_path)
            query.processAllAvailable()
            totals_df = warehouse.read(orders.ORDER_STATUS_TOTALS)
            observed_totals += rows_of(
                totals_df, "order_status", "is_open", "order_count"
            )
    finally:
        query.stop()
    assert observed_totals == [("Pending", True, 1), *[("Delivered", False, 1)] * 3]


def test_query_uses_rocksdb_state_store_and_preserves_session_config(
    spark, tmp_path, warehouse
):
    original_conf = spark.conf.getAll
    feed = Feed(spark, Shop.with_one_of_each().write(tmp_path), state_partitions=2)
    query = activity.start_shipment_milestones(feed, warehouse)
    query.awaitTermination()
    (state_operator,) = query.lastProgress.stateOperators
    assert (
        state_operator.numShufflePartitions == 2
        and "rocksdbPutCount" in state_operator.customMetrics
    )
    assert spark.conf.getAll == original_conf
