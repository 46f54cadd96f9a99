"""Valid and invalid boundary cases for each of the 17 rejection rules."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from starforge.sources import tables
from starforge.warehouse.schema import REJECTED_ROWS
from tests.support.shop import DEFAULT_TIMESTAMP

NOBODY = 2
LOST_ORDER = 2
NOBODYS_ORDER = 3
NOBODYS_PRODUCT = 2
UNKNOWN = 999
DAY, HOUR = timedelta(days=1), timedelta(hours=1)
CALENDAR_END = datetime(2030, 12, 31, 23, 59)


def build_coupon_fields(**overrides) -> dict:
    return {
        "coupon": {
            "discount_type": "Percentage",
            "discount_value": Decimal(150),
            **overrides,
        }
    }


# Each case is (table, row to add, expected rejection rule or None if the row is valid).
CASES = [
    (tables.USERS, {"email": "nobody"}, "email_format"),
    (tables.USERS, {"email": "@"}, None),
    (tables.PRODUCTS, {"current_price": "-0.01"}, "price_rule"),
    (tables.PRODUCTS, {"current_price": "0.00", "stock_quantity": 0}, None),
    (tables.PRODUCTS, {"stock_quantity": -1}, "stock_rule"),
    (tables.PRODUCTS, {"stock_quantity": None}, "stock_rule"),
    (tables.ORDER_COUPONS, build_coupon_fields(discount_type="Bogo"), "coupon_rule"),
    (
        tables.ORDER_COUPONS,
        build_coupon_fields(valid_from=CALENDAR_END, valid_until=DEFAULT_TIMESTAMP),
        "coupon_window",
    ),
    (
        tables.ORDER_COUPONS,
        build_coupon_fields(
            valid_from=DEFAULT_TIMESTAMP, valid_until=DEFAULT_TIMESTAMP
        ),
        None,
    ),
    (tables.ORDER_COUPONS, {"discount_applied": "-1.00"}, "orphan_or_amount"),
    (tables.ORDER_COUPONS, {"discount_applied": "0.00"}, None),
    (tables.ORDER_ITEMS, {"order_id": UNKNOWN, "quantity": None}, "orphan"),
    (tables.ORDER_ITEMS, {"order_id": LOST_ORDER, "quantity": 2}, "type_cast"),
    (tables.ORDER_ITEMS, {"subtotal": "10.01"}, "subtotal_rule"),
    (tables.ORDER_ITEMS, {"quantity": 0, "subtotal": "0.00"}, None),
    (tables.ORDER_ITEMS, {"order_id": NOBODYS_ORDER}, "orphan_key"),
    (tables.ORDER_ITEMS, {"product_id": NOBODYS_PRODUCT}, None),
    (tables.PAYMENTS, {"payment_method": "Cash", "amount": "x"}, "mapping"),
    (tables.PAYMENTS, {"provider_transaction_id": " Text "}, "dedup"),
    (
        tables.PAYMENTS,
        {"provider_transaction_id": "TEXT", "payment_method": "WALLET"},
        None,
    ),
    (
        tables.SHIPMENTS,
        {"actual_delivery_date": DEFAULT_TIMESTAMP - DAY},
        "delivery_before_ship",
    ),
    (tables.SHIPMENTS, {"actual_delivery_date": DEFAULT_TIMESTAMP - HOUR}, None),
    (
        tables.SHIPMENTS,
        {"estimated_delivery_date": CALENDAR_END + HOUR},
        "date_not_in_dim",
    ),
    (
        tables.SHIPMENTS,
        {"estimated_delivery_date": CALENDAR_END, "shipped_date": None},
        None,
    ),
    (tables.RETURNS, {"refund_amount": "10.01"}, "refund_rule"),
    (tables.RETURNS, {"refund_amount": "10.00"}, None),
    (tables.REVIEWS, {"rating": 6}, "rating_rule"),
    (tables.REVIEWS, {"rating": 5, "order_item_id": UNKNOWN}, None),
    (tables.CART_ITEMS, {"quantity": 0}, "quantity_rule"),
    (tables.CART_ITEMS, {"quantity": 1}, None),
]
NUMBERED_CASES = list(enumerate(CASES, 100))
ID_COLUMN_BY_TABLE = {tables.ORDER_COUPONS: "coupon_id", tables.CART_ITEMS: "cart_id"}


def test_cases_cover_every_rule():
    assert len({rule for *_, rule in CASES if rule}) == 17
