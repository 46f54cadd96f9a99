"""Tests that streaming order lines causes no redundant writes."""

from datetime import datetime

from starforge.plans.backfill import backfill
from starforge.sources import tables
from starforge.sources.polled import PolledSource
from starforge.streaming.feed import Feed
from starforge.streaming.star import start_facts
from starforge.warehouse.schema import DIMENSIONS, FACT_SALES, REJECTED_ROWS
from tests.support.compare import rows_of
from tests.support.plans import capture_written_dataframes
from tests.support.shop import Shop


def test_order_lines_are_materialized_once_and_use_latest_order_id(
    spark, tmp_path, warehouse, monkeypatch
):
    order_items = tables.ORDER_ITEMS
    updated_at = datetime(2026, 3, 2)
    shop = Shop.with_one_of_each().add(order_items, id=4, quantity=2)
    shop.add(order_items, id=2).add(order_items, id=2, order_id=9, polled_at=updated_at)
    shop.add(order_items, id=3, order_id=9, product_id=9).add(
        order_items, id=3, polled_at=updated_at
    )
    source = PolledSource(spark, shop.write(tmp_path))
    backfill(source, warehouse, DIMENSIONS)

    written_dfs = capture_written_dataframes(monkeypatch)
    start_facts(Feed(spark, source.folder), warehouse, source).awaitTermination()
    sales_df = warehouse.read(FACT_SALES)
    assert rows_of(sales_df, "order_item_id", "allocated_discount") == [
        (1, 0.5),
        (3, 0.5),
    ]
    rejected_df = warehouse.read(REJECTED_ROWS)
    assert rows_of(rejected_df, "source_id", "rule_name") == [("4", "subtotal_rule")]
    assert sum("unit_price" in df.columns for df in written_dfs) == 2
