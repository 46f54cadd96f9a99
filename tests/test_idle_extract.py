"""Tests that a run with no new data skips unnecessary computation and materialization."""

from dataclasses import replace
from datetime import date

from starforge.operators.dedup import DUPLICATE_FLAG_COLUMN
from starforge.plans.extract import Extraction
from starforge.plans.positions import Progress
from starforge.sources import tables
from starforge.sources.polled import PolledSource
from tests.support.compare import rows_of
from tests.support.shop import Shop


def test_idle_run_flags_only_logged_duplicates_and_omits_tags_from_stock(
    spark, tmp_path
):
    tables_with_duplicates = (tables.ORDERS, tables.CART_ITEMS, tables.PAYMENTS)
    shop = Shop.with_one_of_each()
    for table in tables_with_duplicates:
        shop.add(table)
    source = PolledSource(spark, shop.write(tmp_path))
    progress = Progress.after_reading(source)
    first_batch = Extraction(source, progress, date(2026, 3, 1)).select()
    idle_batch = Extraction(
        source, replace(progress, state=first_batch.state), date(2026, 3, 2)
    ).select()

    orders, carts, payments = (
        idle_batch.selected[table] for table in tables_with_duplicates
    )
    assert (
        orders.count,
        carts.count,
        rows_of(payments.rows, DUPLICATE_FLAG_COLUMN),
    ) == (1, 1, [(True,)])
    assert DUPLICATE_FLAG_COLUMN not in orders.rows.columns + carts.rows.columns
    stock_df = idle_batch.catalog.stock.rows
    assert (
        rows_of(stock_df, "id", "stock_quantity") == [(1, 1)]
        and "tags" not in stock_df.columns
    )
