"""Scenario tests for refreshing a warehouse across multiple runs."""

from datetime import date, datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from starforge.operators.history import MIN_EFFECTIVE_DATE, MAX_EFFECTIVE_DATE
from starforge.operators.merge import ACTION_COLUMN, DELETED
from starforge.plans.extract import Extraction, ExtractSettings
from starforge.plans.mirror import EXPORTED_TABLES, export_snapshot
from starforge.plans.positions import Progress
from starforge.queries.dimensions import dim_carrier_load, dim_product_merge
from starforge.queries.facts import (
    discount_allocation,
    fact_inventory_daily_load,
    fact_sales_load,
)
from starforge.runtime.frames import ddl, literal_rows
from starforge.sources import tables
from starforge.sources.polled import PolledSource
from starforge.timeline import MONTH_START, Tick
from starforge.warehouse import schema
from starforge.warehouse.constraints import IntegrityError, verify
from tests.support.compare import rows_of
from tests.support.shop import Shop

BRIDGE = schema.BRIDGE_PRODUCT_TAG


def march_timestamp(day: int, hour: int = 12) -> datetime:
    return datetime(2026, 3, day, hour)


def test_batch_size_limit_defers_remaining_backlog_to_next_run(spark, tmp_path):
    shop = Shop.with_one_of_each()
    for order_id in (9, 3, 5):
        shop.add(tables.ORDERS, id=order_id, polled_at=march_timestamp(2))
        shop.add(
            tables.ORDER_ITEMS,
            id=order_id,
            order_id=order_id,
            polled_at=march_timestamp(2),
        )
    source = PolledSource(spark, shop.write(tmp_path))
    progress = Progress.after_reading(source.at(march_timestamp(1)))
    batch = Extraction(
        source, progress, date(2026, 3, 2), ExtractSettings(batch_size=2)
    ).select()
    assert rows_of(batch.selected[tables.ORDER_ITEMS].rows, "order_id") == [
        (1,),
        (3,),
        (5,),
    ]
    assert (progress.state["wm:shop_orders"], batch.state["wm:shop_orders"]) == (
        "1",
        "5",
    )


def test_first_run_fetches_parent_rows_beyond_batch_size_limit(
    spark, tmp_path, warehouse
):
    shop = Shop().add(tables.ORDERS).add(tables.ORDERS, id=2)
    shop.add(tables.ORDER_ITEMS, order_id=2).add(tables.PAYMENTS, order_id=2)
    source = PolledSource(spark, shop.write(tmp_path))
    progress = Progress.of_warehouse(warehouse.snapshot())
    extraction = Extraction(
        source, progress, date(2026, 3, 2), ExtractSettings(batch_size=1)
    )
    batch = extraction.select_with_parents()
    assert [
        batch.selected[table].count for table in (tables.ORDERS, tables.ORDER_ITEMS)
    ] == [1, 0]
    assert rows_of(batch.parents(tables.ORDERS), "id") == [(1,), (2,)]


def test_existing_carrier_keeps_its_spelling_and_key(spark, tmp_path, warehouse):
    source_dir = (
        Shop()
        .add(tables.ORDERS)
        .add(tables.SHIPMENTS, carrier_name="ÖkoPost")
        .write(tmp_path)
    )
    before = rows_of(dim_carrier_load(spark, source_dir, warehouse.location))
    next_batch = Shop().add(tables.SHIPMENTS, id=2, carrier_name="OKOPOST")
    next_batch.add(tables.SHIPMENTS, id=3, carrier_name="oko post").write(
        tmp_path, "part-1"
    )
    existing, inserted = rows_of(
        dim_carrier_load(spark, source_dir, warehouse.location)
    )
    assert [existing] == before and (existing[1], inserted[1]) == (
        "ÖkoPost",
        "Oko Post",
    )


def test_carrier_deduplication_ignores_only_case_and_accents(spark, tmp_path):
    distinct_names = [
        "Go2 Post",
        "Go² Post",
        "Aero Line",
        "Æro Line",
        "GoCo",
        "Go\N{ZERO WIDTH SPACE}Co",
    ]
    equivalent_names = ["Eclair", "ÉCLAIR", "e\N{COMBINING ACUTE ACCENT}clair"]
    shop = Shop().add(tables.ORDERS)
    for shipment_id, name in enumerate(distinct_names + equivalent_names):
        shop.add(tables.SHIPMENTS, id=shipment_id, carrier_name=name)
    carriers_df = dim_carrier_load(spark, shop.write(tmp_path))
    assert rows_of(carriers_df, "carrier_name") == sorted(
        zip([*distinct_names, "Eclair"])
    )


def test_order_line_is_kept_when_allocated_discount_overflows(spark, tmp_path):
    shop = Shop.with_one_of_each().add(tables.ORDERS, id=2)
    shop.add(tables.ORDER_COUPONS, order_id=2, discount_applied="100.00")
    for item_id, amount in enumerate(["2000000.00", "-2000000.00", "0.01"], 2):
        shop.add(
            tables.ORDER_ITEMS,
            id=item_id,
            order_id=2,
            unit_price=amount,
            subtotal=amount,
        )
    for query in (discount_allocation, fact_sales_load):
        allocations = rows_of(
            query(spark, shop.write(tmp_path)), "order_item_id", "allocated_discount"
        )
        assert allocations == [(1, 1), (2, None), (3, None), (4, 100)]


def test_rejected_stock_interval_is_logged_once(spark, tmp_path, warehouse):
    shop = Shop.with_one_of_each().add(
        tables.PRODUCTS, stock_quantity=-1, polled_at=march_timestamp(1)
    )
    shop.add(tables.PRODUCTS, polled_at=march_timestamp(21))
    assert (
        fact_inventory_daily_load(
            spark, shop.write(tmp_path), warehouse.location
        ).count()
        == 10
    )
    assert rows_of(warehouse.read(schema.REJECTED_ROWS), "reason") == [
        ("the stock is -1 as of 2026-03-01 (from 2026-03-01 to 2026-03-20)",)
    ]


def test_run_dated_before_current_scd2_version_fails(spark, tmp_path, warehouse):
    shop = Shop().add(tables.PRODUCTS)
    for day in (5, 6):
        shop.add(tables.PRODUCTS, current_price=day, polled_at=march_timestamp(day))
    ticks = [
        MONTH_START,
        Tick(march_timestamp(5), date(2026, 3, 5)),
        Tick(None, date(2026, 3, 4)),
    ]
    with pytest.raises(Exception, match="precedes the open version of 1"):
        dim_product_merge(spark, shop.write(tmp_path), warehouse.location, ticks)
    assert warehouse.snapshot().run_id == 2


def test_constraint_violations_prevent_publishing(spark, warehouse):
    version = (
        7,
        1,
        *["text"] * 4,
        None,
        Decimal(1),
        date(2026, 1, 1),
        MAX_EFFECTIVE_DATE,
        True,
    )
    rows_by_table = {schema.DIM_PRODUCT: [version], BRIDGE: [(7, 99), (7, 99)]}
    with pytest.raises(IntegrityError) as exc_info, warehouse.start() as run:
        for table, rows in rows_by_table.items():
            run.append(table, literal_rows(spark, rows, ddl(table.columns)))
        verify(run)
    assert str(exc_info.value).split("; ") == [
        "foreign_key bridge_product_tag.tag_key: 2",
        "history dim_product: 1",
        "not_null dim_product.category_level3: 1",
        "unique bridge_product_tag.product_key+tag_key: 1",
    ]
    assert warehouse.snapshot().run_id == 0


def test_deleting_referenced_dimension_version_violates_foreign_key(spark, warehouse):
    version = (
        7,
        1,
        *["text"] * 5,
        Decimal(1),
        MIN_EFFECTIVE_DATE,
        MAX_EFFECTIVE_DATE,
        True,
    )
    versions_df = literal_rows(spark, [version], ddl(schema.DIM_PRODUCT.columns))
    with warehouse.start() as run:
        run.append(schema.DIM_PRODUCT, versions_df)
        for table, rows in {
            schema.DIM_TAG: [(1, 1, "")],
            BRIDGE: [(7, 1), (7, 1)],
        }.items():
            run.append(table, literal_rows(spark, rows, ddl(table.columns)))
    with pytest.raises(IntegrityError) as exc_info, warehouse.start() as run:
        run.write(
            schema.DIM_PRODUCT,
            versions_df.selectExpr("*", f"'{DELETED}' AS {ACTION_COLUMN}"),
        )
        verify(run)
    assert str(exc_info.value) == "foreign_key bridge_product_tag.product_key: 2"


def test_export_overwrites_previous_snapshot_and_excludes_password_hash(
    spark, tmp_path, warehouse
):
    source = PolledSource(spark, Shop.with_one_of_each().write(tmp_path))
    for _ in range(2):
        snapshot = export_snapshot(source, warehouse)
    users_df = snapshot.read(EXPORTED_TABLES[tables.USERS])
    assert users_df.count() == 1
    assert "password_hash" not in spark.read.parquet(*users_df.inputFiles()).columns
