"""Tests for every report and audit against hand-calculated results on a small dataset."""

import inspect
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from starforge.audits import reconciliation, source
from starforge.plans.backfill import backfill
from starforge.reports import (
    customers,
    export,
    fulfilment,
    payments,
    products,
    revenue,
    stock,
)
from starforge.sources import tables
from starforge.sources.polled import PolledSource
from starforge.warehouse.store import Warehouse
from tests.support.compare import assert_rows_equal, rows_of
from tests.support.shop import Shop


def february_timestamp(day: int, hour: int = 12, minute: int = 0) -> datetime:
    return datetime(2026, 2, day, hour, minute)


def march_timestamp(day: int, hour: int = 12) -> datetime:
    return datetime(2026, 3, day, hour)


def build_small_shop() -> Shop:
    """Build the test dataset. Event and poll timestamps default to noon on 20 February."""
    shop = Shop().add(tables.USERS).add(tables.USERS, id=3, email="sells only")
    shop.add(
        tables.USERS, id=2, email=" ADA@example.com", created_at=datetime(2026, 1, 5)
    )
    for address_id, city in [(1, "Oakton"), (2, "")]:
        shop.add(tables.ADDRESSES, id=address_id, city=city, state="OR", country="USA")
    for category_id, parent_id, name in [
        (1, None, "Kitchen"),
        (2, 1, "Cups"),
        (3, None, "Garden"),
    ]:
        shop.add(
            tables.CATEGORIES, id=category_id, parent_category_id=parent_id, name=name
        )

    # The cup is out of stock until 4 March. Its price rises and its category changes on 2 March.
    cup = {
        "name": "Cup",
        "tags": [{"tag_id": 1, "name": "new"}, {"tag_id": 2, "name": "New"}],
    }
    shop.add(tables.PRODUCTS, **cup, category_id=2, stock_quantity=0)
    for day, units in [(2, 0), (4, 6)]:
        updates = {
            "category_id": 3,
            "current_price": 12,
            "polled_at": march_timestamp(day),
        }
        shop.add(tables.PRODUCTS, **cup, **updates, stock_quantity=units)
    pot = {
        "id": 2,
        "name": "Pot",
        "category_id": 99,
        "seller_id": 3,
        "current_price": 5,
    }
    shop.add(tables.PRODUCTS, **pot, tags=[], stock_quantity=2)
    shop.add(
        tables.PRODUCTS, **pot, tags=[], stock_quantity=-1, polled_at=march_timestamp(3)
    )

    for status, *time in [("Pending", 12), ("?", 13), ("Delivered", 13, 30)]:
        shop.add(tables.ORDERS, status=status, polled_at=february_timestamp(20, *time))
    shop.add(
        tables.ORDERS,
        id=2,
        shipping_address_id=2,
        order_date=march_timestamp(2),
        polled_at=march_timestamp(2),
    )
    shop.add(tables.ORDERS, id=3, user_id=2, status="Delivered").add(
        tables.ORDERS, id=4
    )
    shop.add(
        tables.ORDERS, id=3, user_id=2, status="Cancelled", polled_at=march_timestamp(2)
    )
    shop.add(tables.ORDER_ITEMS, quantity=2, subtotal=20)
    shop.add(
        tables.ORDER_ITEMS, id=2, product_id=2, quantity=4, unit_price=5, subtotal=20
    )
    shop.add(
        tables.ORDER_ITEMS,
        id=3,
        order_id=2,
        unit_price=12,
        subtotal=12,
        polled_at=march_timestamp(2),
    )
    for item_id, order_id, subtotal in [(4, 3, 10), (5, 4, 7), (6, 77, 10)]:
        shop.add(tables.ORDER_ITEMS, id=item_id, order_id=order_id, subtotal=subtotal)
    coupon = {"code": "hi", "discount_type": "Fixed", "discount_value": Decimal(1)}
    for order_id, amount in [(1, 4), (4, 1)]:
        expired_coupon = coupon | {"valid_until": february_timestamp(19)}
        shop.add(
            tables.ORDER_COUPONS,
            order_id=order_id,
            discount_applied=amount,
            coupon=expired_coupon,
        )

    attempts = [(1, "Failed", "36"), (1, "Success", "36"), (3, "Success", "10")]
    for payment_id, (order_id, status, amount) in enumerate(attempts, 1):
        payment_fields = {"order_id": order_id, "status": status, "amount": amount}
        shop.add(
            tables.PAYMENTS,
            id=payment_id,
            provider_transaction_id=str(payment_id),
            **payment_fields
        )
    early_arrival = {
        "payment_date": march_timestamp(2),
        "polled_at": march_timestamp(2, 11),
    }
    shop.add(
        tables.PAYMENTS, id=4, order_id=2, payment_method="Transfer", **early_arrival
    )
    for shipment_id, ship_day, due_at, delivery_day in [
        (1, 21, february_timestamp(22), 24),
        (2, 22, None, 22),
    ]:
        dates = {
            "estimated_delivery_date": due_at,
            "actual_delivery_date": february_timestamp(delivery_day),
        }
        shop.add(
            tables.SHIPMENTS,
            id=shipment_id,
            carrier_name="DHL",
            shipped_date=february_timestamp(ship_day),
            **dates
        )
    shop.add(tables.RETURNS, status="Refunded", refund_amount=5).add(
        tables.RETURNS, id=2
    )
    shop.add(tables.RETURNS, id=3, order_item_id=4, status="Refunded")
    shop.add(tables.REVIEWS, rating=5).add(
        tables.REVIEWS, id=2, order_item_id=3, rating=2
    )
    for cart_id, (user_id, day) in enumerate([(1, 13), (1, 12), (1, 25), (2, 20)]):
        shop.add(
            tables.CART_ITEMS,
            cart_id=cart_id,
            user_id=user_id,
            added_at=february_timestamp(day),
        )
    return shop


EXPECTED_ROWS_BY_REPORT = {
    revenue.net_revenue_by_month_category: [
        (202602, "Kitchen", 1, 2, 20, 2, 18),
        (202602, "N/A", 1, 4, 20, 2, 18),
        (202603, "Garden", 1, 1, 12, 0, 12),
    ],
    revenue.revenue_by_tag: [(1, "new", 2, 1, 30, 15.0), (2, "new", 2, 1, 30, 15.0)],
    revenue.geography_revenue_rollup: [
        ("city", "USA", "OR", "Oakton", 1, 1, 36),
        ("city", "USA", "OR", "", 1, 1, 12),
        ("state", "USA", "OR", None, 2, 1, 48),
        ("country", "USA", None, None, 2, 1, 48),
        ("total", None, None, None, 2, 1, 48),
    ],
    revenue.daily_revenue_trend: [
        ("USA", date(2026, 2, 20) + timedelta(day_offset), *metrics, None)
        for day_offset, metrics in enumerate(
            [(36, 36, 36), *[(0, 36, 36)] * 6, *[(0, 0, 36)] * 3, (12, 12, 48)]
        )
    ],
    revenue.category_subtree_revenue: [
        (1, 1, 2, 0, 0, 0),
        (2, 2, 1, 0, 0, 0),
        (3, 1, 1, 30, 30, 1),
    ],
    products.top_products_per_category: [
        (20261, "Garden", 1, 1, "Cup", 3, 30, 30),
        (20261, "N/A", 1, 2, "Pot", 4, 18, 18),
    ],
    products.price_change_impact: [(1, date(2026, 3, 2), 10, 12, 2, 1, 18, 12)],
    products.product_refunds_and_ratings: [
        (1, "Cup", 3, 30, 3, 15, 2, 3.5, 0.5),
        (2, "Pot", 4, 18, 0, 0, 0, None, 0.0),
    ],
    customers.seller_scorecard: [(1, 2, 1, 30, 1, 1, 15), (3, 1, 1, 18, 0, 1, 0)],
    customers.customer_cohort_retention: [
        (202602, 0, 1, 1, 36, 1.0),
        (202602, 1, 1, 1, 12, 1.0),
    ],
    customers.cart_to_purchase_funnel: [(202602, "Kitchen", 4, 2, 1, 0.5)],
    customers.customer_identity_clusters: [(1, 1, 2), (2, 1, 2), (3, 3, 1)],
    payments.payment_success_by_method: [
        (202602, "Wallet", 3, 2, 1, 0, 2 / 3, 46, 1),
        (202603, "Transfer", 1, 0, 0, 1, None, 0, 0),
    ],
    payments.coupon_performance: [(1, "HI", 2, 1, 5, 2, 36)],
    fulfilment.carrier_lateness: [("DHL", 202602, 2, 1, 1, 1.0, 1.5, 1.5, 2)],
    fulfilment.shipments_in_transit_daily: [
        ("DHL", date(2026, 2, day), 1, overdue)
        for day, overdue in [(21, 0), (22, 0), (23, 1)]
    ],
    fulfilment.order_status_durations: [
        ("Pending", "Delivered", 1, 90.0, 90, False),
        ("Delivered", "Cancelled", 1, 14400.0, 14400, True),
    ],
    stock.monthly_closing_stock: [
        (202602, 1, 1, 1, 0, 0),
        (202602, 3, 1, 0, 2, 10),
        (202603, 1, 1, 0, 6, 72),
        (202603, 3, 1, 0, 2, 10),
    ],
    stock.stockout_spells: [(1, date(2026, 2, 20), date(2026, 3, 3), 12, 6)],
    stock.inventory_turnover: [
        (202602, 1, 9, 0.0, 2, None, 0.0),
        (202602, 2, 9, 2.0, 4, 2.0, 4.5),
        (202603, 1, 4, 1.5, 1, 1 / 1.5, 6.0),
        (202603, 2, 2, 2.0, 0, 0.0, None),
    ],
    source.capture_gap_audit: [
        ("shop_orders", 2, "late_insert", march_timestamp(2)),
        ("shop_orders", 3, "missed_update", march_timestamp(2)),
    ],
    source.early_arriving_facts: [
        ("shop_orders.user_id", 4, 0, 0, None),
        ("shop_orders.shipping_address_id", 4, 0, 0, None),
        ("order_items.product_id", 6, 0, 0, None),
        ("order_items.order_id", 5, 0, 1, None),
        ("item_returns.order_item_id", 3, 0, 0, None),
        ("payments.order_id", 3, 1, 0, 60),
        ("shipments.order_id", 2, 0, 0, None),
    ],
    reconciliation.sales_load_reconciliation: [
        (0, "orphan", 1, 1, 10),
        (202602, "loaded", 3, 2, 50),
        (202602, "subtotal_rule", 1, 1, 7),
        (202603, "loaded", 1, 1, 12),
    ],
    reconciliation.coupon_discount_reconciliation: [
        (1, 1, 4, 2, 4, 0, "balanced"),
        (4, 1, 1, 0, 0, 1, "no_lines"),
    ],
    reconciliation.order_payment_reconciliation: [
        (1, 36, 36, 1, 5, 0, "settled"),
        (2, 12, 0, 0, 0, 12, "underpaid"),
        (3, 0, 10, 1, 10, -10, "overpaid"),
    ],
}


@pytest.fixture(scope="module")
def source_dir(tmp_path_factory) -> str:
    return build_small_shop().write(tmp_path_factory.mktemp("small"))


@pytest.fixture(scope="module")
def warehouse_dir(spark, source_dir, tmp_path_factory) -> str:
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))
    return backfill(PolledSource(spark, source_dir), warehouse).location


@pytest.mark.parametrize("report", EXPECTED_ROWS_BY_REPORT)
def test_report_returns_expected_rows(spark, source_dir, warehouse_dir, report):
    reads_warehouse = "location" in inspect.signature(report).parameters
    assert_rows_equal(
        report(spark, warehouse_dir if reads_warehouse else source_dir),
        EXPECTED_ROWS_BY_REPORT[report],
    )


def test_integrity_audit(spark, source_dir):
    assert rows_of(
        source.integrity_audit(spark, source_dir).filter("violations > 0")
    ) == [
        ("foreign_key", "order_items.order_id", 1),
        ("foreign_key", "products.category_id", 1),
        ("unique", "shop_users.email", 1),
    ]


def test_export_overwrites_previous_output(spark, warehouse_dir, tmp_path):
    for _ in range(2):
        exported_df = export.sales_star_export(spark, warehouse_dir, str(tmp_path))
    assert rows_of(
        exported_df, "order_item_id", "weekday_name", "list_price", "tags"
    ) == [
        (1, "Friday", 10, ["new", "new"]),
        (2, "Friday", 5, []),
        (3, "Monday", 12, ["new", "new"]),
        (4, "Friday", 10, ["new", "new"]),
    ]
