"""Tests for repairs, retries, compaction and no-op runs on a warehouse loaded by scheduled runs."""

import shutil
import uuid
from datetime import date, datetime

import pytest

from starforge.plans.backfill import backfill
from starforge.plans.extract import scan_catalog
from starforge.plans.positions import Positions, build_product_index
from starforge.sources import tables
from starforge.sources.polled import PolledSource
from starforge.warehouse import schema
from tests.support.compare import rows_of
from tests.support.model import FACTS
from tests.support.shop import Shop


@pytest.fixture(scope="module")
def shop(messy_dir):
    return Shop.read(messy_dir)


def changed_since(warehouse, run_id: int) -> list:
    snapshot = warehouse.snapshot()
    return [
        table for table in schema.STAR_TABLES if snapshot.changed_since(table, run_id)
    ]


def test_backfill_is_idempotent(spark, messy_dir, warehouse):
    for _ in range(2):
        snapshot = backfill(PolledSource(spark, messy_dir), warehouse)
    assert all(map(snapshot.row_count, schema.STAR_TABLES)) and not changed_since(
        warehouse, 1
    )


def test_only_products_with_changed_attributes_or_tags_are_relinked(spark, tmp_path):
    shop = Shop.with_one_of_each().add(tables.PRODUCTS, id=2).add(tables.PRODUCTS, id=3)
    shop.add(tables.PRODUCTS, polled_at=datetime(2026, 3, 2))
    shop.add(tables.PRODUCTS, id=2, tags=[], polled_at=datetime(2026, 3, 3))
    shop.add(
        tables.PRODUCTS,
        tags=[{"tag_id": 1, "name": "hot"}],
        polled_at=datetime(2026, 3, 4),
    )
    source = PolledSource(spark, shop.write(tmp_path))
    positions = Positions({})
    scan_results = []
    for day in (1, 2, 3, 4):
        previous_index = build_product_index(
            source.at(datetime(2026, 3, max(day - 1, 1)))
        )
        scan = scan_catalog(
            source.at(datetime(2026, 3, day)), positions, previous_index, None
        )
        scan_results.append(
            (scan.changed.count, rows_of(scan.relinked.rows, "id"), scan.tags.count)
        )
    assert scan_results[1:] == [(0, [], 0), (0, [(2,)], 0), (0, [], 1)]
