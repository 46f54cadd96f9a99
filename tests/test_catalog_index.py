"""Tests for incremental product index updates, which merge only newly arrived records."""

from datetime import date, datetime

import pytest

from starforge.plans import extract
from starforge.plans.extract import CatalogScan, Extraction, scan_catalog
from starforge.plans.load import Loader
from starforge.plans.positions import Positions, Progress, build_product_index
from starforge.runtime.scratch import land
from starforge.sources.polled import PolledSource
from starforge.sources.tables import CATEGORIES, PRODUCTS
from starforge.warehouse.schema import PRODUCT_INDEX
from starforge.warehouse.store import Warehouse
from tests.support.compare import rows_of
from tests.support.shop import Shop


def march_timestamp(day: int) -> datetime:
    return datetime(2026, 3, day)


def build_polled_shop(*days: int) -> Shop:
    shop = Shop()
    for day in days:
        shop.add(PRODUCTS, id=day, polled_at=march_timestamp(day))
    return shop


def scan_and_verify_index(
    source: PolledSource, warehouse: Warehouse, day: int
) -> CatalogScan:
    """Run a catalog scan and assert that the stored index matches a full rebuild."""
    with warehouse.start() as run:
        stored_index_df = run.read(PRODUCT_INDEX)
        scan = scan_catalog(
            source, Positions(run.state), stored_index_df, date(2026, 3, day)
        )
        Loader(run).index_products(scan.unsaved)
    rebuilt_rows = rows_of(build_product_index(source), *PRODUCT_INDEX.columns)
    assert rows_of(warehouse.read(PRODUCT_INDEX)) == rebuilt_rows
    return scan


def test_incremental_read_opens_only_new_files(spark, tmp_path):
    source_dir = tmp_path / "with space"
    source = PolledSource(spark, build_polled_shop(2, 4).write(source_dir))
    cursor = source.cursor(PRODUCTS)
    assert rows_of(source.states_since(PRODUCTS, cursor)) == []
    build_polled_shop(1, 5).write(source_dir, "part-1")
    incremental_df = source.states_since(PRODUCTS, cursor)
    assert (
        rows_of(incremental_df, "id") == [(1,), (5,)]
        and len(incremental_df.inputFiles()) == 1
    )


def test_incremental_read_includes_late_rows_and_rows_past_previous_cutoff(
    spark, tmp_path
):
    source = PolledSource(spark, build_polled_shop(2, 3, 4, 8).write(tmp_path))
    cursor = source.at(march_timestamp(3)).cursor(PRODUCTS)
    build_polled_shop(1, 5, 9).write(tmp_path, "part-1")
    assert rows_of(
        source.at(march_timestamp(5)).states_since(PRODUCTS, cursor), "id"
    ) == [(1,), (4,), (5,)]


@pytest.mark.parametrize(
    "part, as_of",
    [("part-0", None), ("earlier-name", None), ("part-1", march_timestamp(1))],
    ids=["rewritten", "out of order", "moved back"],
)
def test_cursor_is_invalidated_by_non_append_changes(spark, tmp_path, part, as_of):
    source = PolledSource(spark, build_polled_shop(2).write(tmp_path))
    cursor = source.cursor(PRODUCTS)
    build_polled_shop(2, 3, 4).write(tmp_path, part)
    assert source.at(as_of).states_since(PRODUCTS, cursor) is None


def test_incremental_index_matches_full_rebuild(spark, tmp_path, warehouse):
    source = PolledSource(
        spark, build_polled_shop(2, 3, 4, 5).add(CATEGORIES).write(tmp_path)
    )
    assert scan_and_verify_index(source, warehouse, 6).changed.count == 4

    updates = Shop().add(
        PRODUCTS, id=2, stock_quantity=99, polled_at=march_timestamp(1)
    )
    updates.add(PRODUCTS, id=3, stock_quantity=7, polled_at=march_timestamp(6))
    updates.add(
        PRODUCTS,
        id=4,
        tags=[{"tag_id": 1, "name": "renamed"}],
        polled_at=march_timestamp(7),
    )
    updates.write(tmp_path, "part-1")
    scan = scan_and_verify_index(source, warehouse, 7)
    assert scan.unsaved.count == 3 and rows_of(scan.relinked.rows, "id") == [(3,)]
    assert rows_of(scan.stock.rows, "id", "stock_quantity") == [
        (2, 1),
        (3, 7),
        (4, 1),
        (5, 1),
    ]
    assert rows_of(scan.tags.rows, "name") == [("renamed",)]

    Shop().add(CATEGORIES, name="Moved", polled_at=march_timestamp(7)).write(
        tmp_path, "part-2"
    )
    scan = scan_and_verify_index(source, warehouse, 7)
    assert (scan.unsaved.count, scan.changed.count, scan.tags.count) == (0, 4, 0)

    build_polled_shop(6).write(tmp_path, "earlier-name")
    assert rows_of(scan_and_verify_index(source, warehouse, 7).changed.rows, "id") == [
        (6,)
    ]


def test_unchanged_catalog_is_not_rescanned_on_a_new_day(
    spark, tmp_path, warehouse, monkeypatch
):
    shop = build_polled_shop(2, 3).add(
        PRODUCTS, id=3, stock_quantity=7, polled_at=march_timestamp(4)
    )
    source = PolledSource(spark, shop.write(tmp_path))
    with warehouse.start() as run:
        batch = Extraction(
            source, Progress.of_warehouse(run.published), date(2026, 3, 4)
        ).select()
        Loader(run).index_products(batch.catalog.unsaved)
        run.state.update(batch.state)

    input_files = []

    def land_spy(df, *args, **kwargs):
        input_files.extend(df.inputFiles())
        return land(df, *args, **kwargs)

    monkeypatch.setattr(extract, "land", land_spy)
    progress = Progress.of_warehouse(warehouse.snapshot())
    stock = Extraction(source, progress, date(2026, 3, 5)).select().catalog.stock
    assert rows_of(stock.rows, "id", "stock_quantity") == [(2, 1), (3, 7)]
    assert input_files and not any("products.parquet" in file for file in input_files)
