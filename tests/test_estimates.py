"""Tests that approximate reports stay within their error bounds."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from starforge.reports import estimates
from starforge.sources import tables
from tests.support.compare import rows_of
from tests.support.shop import Shop


@pytest.fixture(scope="module", params=["messy", "empty", "sample"])
def folder(request, data_root):
    if request.param == "sample":
        return str(data_root / "sf0.1")
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="module")
def shop(folder):
    return Shop.read(folder)


@pytest.fixture(scope="module")
def orders(shop):
    return {row["id"]: row for row in shop.current(tables.ORDERS) if row["order_date"]}


def get_order_month_key(order: dict) -> tuple[int, int]:
    return int(f"{order['order_date']:%Y%m}"), 0


def test_distinct_buyers(spark, folder, shop, orders):
    seller_by_product = {
        row["id"]: row["seller_id"] for row in shop.current(tables.PRODUCTS)
    }
    buyers = defaultdict(list)
    for line in shop.current(tables.ORDER_ITEMS):
        if (order := orders.get(line["order_id"])) and line[
            "product_id"
        ] in seller_by_product:
            for month in get_order_month_key(order):
                buyers[seller_by_product[line["product_id"]], month].append(
                    order["user_id"]
                )

    actual = rows_of(estimates.approx_distinct_buyers(spark, folder))
    assert [row[:3] for row in actual] == sorted(
        (*key, len(ids)) for key, ids in buyers.items()
    )
    count_pairs = [(row[3], len(set(buyers[row[:2]]))) for row in actual]
    assert all(
        abs(approx - exact) <= max(0.05 * exact, 2) for approx, exact in count_pairs
    )


def test_delivery_percentiles(spark, folder, shop, orders):
    durations = defaultdict(list)
    for shipment in shop.current(tables.SHIPMENTS):
        order = orders.get(shipment["order_id"])
        delivered_at = shipment["actual_delivery_date"]
        if order and delivered_at and delivered_at >= order["order_date"]:
            for month in get_order_month_key(order):
                durations[month].append(
                    (delivered_at - order["order_date"]) // timedelta(seconds=1)
                )

    actual = rows_of(estimates.approx_delivery_percentiles(spark, folder))
    assert [row[:2] for row in actual] == sorted(
        (key, len(values)) for key, values in durations.items()
    )
    for month, count, *percentiles in actual:
        sorted_durations = sorted(durations[month])
        for quantile, approx in zip((0.5, 0.9, 0.99), percentiles):
            lower_bound = sorted_durations[
                max(math.floor((quantile - 0.005) * count), 1) - 1
            ]
            assert (
                lower_bound
                <= approx
                <= sorted_durations[math.ceil((quantile + 0.005) * count) - 1]
            )


def assert_hot_products(spark, folder: str, frequencies: Counter) -> None:
    total = frequencies.total()
    actual = rows_of(estimates.approx_hot_products(spark, folder))
    heavy_hitters = {
        product for product, count in frequencies.items() if count >= 0.002 * total
    }
    assert heavy_hitters <= {row[0] for row in actual}
    for product, approx_count, total_rows in actual:
        assert total_rows == total and frequencies[product] >= 0.001 * total
        assert abs(approx_count - frequencies[product]) <= 0.001 * total


def test_hot_products(spark, folder, shop):
    frequencies = Counter(line["product_id"] for line in shop.rows[tables.ORDER_ITEMS])
    assert_hot_products(spark, folder, frequencies)


def test_hot_products_when_cardinality_exceeds_counter_capacity(spark, tmp_path):
    product_expr = (
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 333 < 9 THEN id % 333 ELSE id END"
    )
    lines_df = spark.range(400_000).selectExpr(f"{product_expr} AS product_id")
    lines_df.write.parquet(str(tmp_path / "order_items.parquet"))
    assert_hot_products(
        spark, str(tmp_path), Counter(lines_df.toArrow()["product_id"].to_pylist())
    )
