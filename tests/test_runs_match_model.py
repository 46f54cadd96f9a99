"""Tests for jobs that keep state across runs, against the dict-based warehouse reference model."""

import zlib

import pytest

from starforge.queries import capture
from starforge.sources import tables
from starforge.streaming.replays import streaming_refresh
from starforge.timeline import MONTH_END, THREE_RUNS
from starforge.warehouse import schema
from tests.support.compare import assert_rows_equal, rows_of
from tests.support.shop import Shop

LOADED_TABLES = [table.name for table in schema.LOADED_TABLES]
CALENDAR_DAYS = 4018


@pytest.fixture(scope="module")
def shop(messy_dir):
    return Shop.read(messy_dir)


def _compute_checksums(shop: Shop) -> dict[str, tuple[int, int]]:
    def crc(text: str | None) -> int | None:
        return None if text is None else zlib.crc32(text.encode())

    products = shop.current(tables.PRODUCTS)
    unhashed_columns = (
        "id",
        "category_id",
        "seller_id",
        "current_price",
        "stock_quantity",
        "version",
    )
    product_tags = {
        (row["id"], tag["tag_id"])
        for row in products
        for tag in row["tags"] or []
        if tag
    }
    rows_by_table = {
        "categories": [
            list(row.values())[:3] for row in shop.current(tables.CATEGORIES)
        ],
        "products": [
            [
                *(row[name] for name in unhashed_columns),
                crc(row["name"]),
                crc(row["description"]),
            ]
            for row in products
        ],
        "product_tags": [pair for pair in product_tags if pair[1] is not None],
    }
    return {
        name: (
            len(rows),
            sum(crc("|".join(str(v) for v in row if v is not None)) for row in rows),
        )
        for name, rows in rows_by_table.items()
    }


@pytest.mark.parametrize("folder", ["messy_dir", "empty_dir"])
def test_table_checksum(spark, request, folder):
    source_dir = request.getfixturevalue(folder)
    checksums = _compute_checksums(Shop.read(source_dir))
    expected = [
        (name, count, total, f"{count}:{total}")
        for name, (count, total) in checksums.items()
    ]
    assert_rows_equal(capture.table_checksum(spark, source_dir), expected)


def test_reloads_only_when_checksum_changes(spark, messy_dir, shop, tmp_path):
    expected, previous_checksums = [], {}
    for check_no, tick in enumerate((*THREE_RUNS, MONTH_END), 1):
        checksums = _compute_checksums(shop.as_of(tick.as_of))
        for name, (count, total) in checksums.items():
            reloaded = checksums[name] != previous_checksums.get(name)
            expected.append(
                (check_no, name, f"{count}:{total}", reloaded, count * reloaded)
            )
        previous_checksums = checksums
    assert_rows_equal(
        capture.checksum_gated_reload(spark, messy_dir, str(tmp_path)), expected
    )
    assert len(list(tmp_path.glob("*/run=*"))) == sum(check[3] for check in expected)


def _assign_unique_ids(row: dict) -> dict:
    """Make transaction IDs and reviewed order item IDs unique, as streams do not reject duplicates."""
    if (row.get("provider_transaction_id") or "").split():
        return row | {"provider_transaction_id": str(row["id"])}
    return row | {"order_item_id": row["id"]} if "rating" in row else row
