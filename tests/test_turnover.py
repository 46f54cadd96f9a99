"""Tests that inventory turnover is computed from intervals of constant stock."""

from datetime import datetime

from starforge.reports.stock import inventory_turnover
from starforge.sources import tables
from tests.support.compare import assert_rows_equal
from tests.support.plans import plan_of
from tests.support.shop import Shop


def test_intervals_are_weighted_by_duration_without_exploding_to_daily_rows(
    spark, tmp_path
):
    shop = Shop.with_one_of_each()
    for day, stock in [(3, -1), (5, 7)]:
        shop.add(
            tables.PRODUCTS, stock_quantity=stock, polled_at=datetime(2026, 3, day)
        )
    for day in (2, 3, 5, 6):
        shop.add(tables.ORDERS, id=day, order_date=datetime(2026, 3, day))
        shop.add(tables.ORDER_ITEMS, id=day, order_id=day)
    turnover_df = inventory_turnover(spark, shop.write(tmp_path))
    generate_nodes = [
        line for line in plan_of(turnover_df).splitlines() if "Generate" in line
    ]
    assert len(generate_nodes) == 1 and "MONTH" in generate_nodes[0]
    assert_rows_equal(
        turnover_df,
        [(202602, 1, 9, 1.0, 1, 1.0, 9.0), (202603, 1, 3, 3.0, 2, 2 / 3, 4.5)],
    )
