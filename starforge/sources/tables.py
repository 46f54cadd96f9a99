"""Schemas of the twelve source tables.

Each row is the state of one record at its poll timestamp. Rows with the same key and `polled_at`
are duplicates caused by redelivery.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from starforge.functions.money import MONEY_TYPE

POLLED_AT = "polled_at"
TIMESTAMP = "timestamp_ntz"


@dataclass(frozen=True, eq=False)
class SourceTable:
    """A table's declared schema. `unused` columns are audit-only, not loaded into the warehouse."""

    name: str
    fields: Mapping[str, str]
    key: tuple[str, ...] = ("id",)
    unused: tuple[str, ...] = ()

    @property
    def columns(self) -> dict[str, str]:
        """Names and types of all columns read from the table, including `polled_at`."""
        return {**self.fields, POLLED_AT: TIMESTAMP}

    def __repr__(self) -> str:
        return self.name


# password_hash is deliberately omitted from the schema so that no job can read it.
USERS = SourceTable(
    "shop_users",
    {"id": "bigint", "email": "string", "full_name": "string", "created_at": TIMESTAMP},
)

ADDRESSES = SourceTable(
    "addresses",
    {
        "id": "bigint",
        "user_id": "bigint",
        "address_line1": "string",
        "address_line2": "string",
        "city": "string",
        "state": "string",
        "postal_code": "string",
        "country": "string",
    },
    unused=("user_id", "address_line1", "address_line2"),
)

CATEGORIES = SourceTable(
    "categories", {"id": "bigint", "parent_category_id": "bigint", "name": "string"}
)

PRODUCTS = SourceTable(
    "products",
    {
        "id": "bigint",
        "category_id": "bigint",
        "seller_id": "bigint",
        "name": "string",
        "description": "string",
        "current_price": MONEY_TYPE,
        "stock_quantity": "bigint",
        "version": "bigint",
        "tags": "array<struct<tag_id: bigint, name: string>>",
    },
)

ORDERS = SourceTable(
    "shop_orders",
    {
        "id": "bigint",
        "user_id": "bigint",
        "shipping_address_id": "bigint",
        "order_date": TIMESTAMP,
        "total_amount": MONEY_TYPE,
        "status": "string",
    },
    unused=("total_amount",),
)

ORDER_ITEMS = SourceTable(
    "order_items",
    {
        "id": "bigint",
        "order_id": "bigint",
        "product_id": "bigint",
        "quantity": "bigint",
        "unit_price": MONEY_TYPE,
        "subtotal": MONEY_TYPE,
    },
)

ORDER_COUPONS = SourceTable(
    "order_coupons",
    {
        "order_id": "bigint",
        "coupon_id": "bigint",
        "discount_applied": MONEY_TYPE,
        "coupon": (
            f"struct<code: string, discount_type: string, discount_value: {MONEY_TYPE}, "
            f"valid_from: {TIMESTAMP}, valid_until: {TIMESTAMP}>"
        ),
    },
    key=("order_id", "coupon_id"),
)

PAYMENTS = SourceTable(
    "payments",
    {
        "id": "bigint",
        "order_id": "bigint",
        "payment_method": "string",
        "provider_transaction_id": "string",
        "amount": "string",
        "payment_date": TIMESTAMP,
        "status": "string",
    },
)

SHIPMENTS = SourceTable(
    "shipments",
    {
        "id": "bigint",
        "order_id": "bigint",
        "carrier_name": "string",
        "tracking_number": "string",
        "shipped_date": TIMESTAMP,
        "estimated_delivery_date": TIMESTAMP,
        "actual_delivery_date": TIMESTAMP,
        "status": "string",
    },
)

RETURNS = SourceTable(
    "item_returns",
    {
        "id": "bigint",
        "order_item_id": "bigint",
        "reason": "string",
        "return_date": TIMESTAMP,
        "refund_amount": MONEY_TYPE,
        "status": "string",
    },
)

REVIEWS = SourceTable(
    "product_reviews",
    {
        "id": "bigint",
        "user_id": "bigint",
        "product_id": "bigint",
        "order_item_id": "bigint",
        "rating": "int",
        "comment": "string",
        "created_at": TIMESTAMP,
    },
    unused=("comment",),
)

CART_ITEMS = SourceTable(
    "cart_items",
    {
        "cart_id": "bigint",
        "product_id": "bigint",
        "user_id": "bigint",
        "quantity": "bigint",
        "added_at": TIMESTAMP,
    },
    key=("cart_id", "product_id"),
)

SOURCE_TABLES = (
    USERS,
    ADDRESSES,
    CATEGORIES,
    PRODUCTS,
    ORDERS,
    ORDER_ITEMS,
    ORDER_COUPONS,
    PAYMENTS,
    SHIPMENTS,
    RETURNS,
    REVIEWS,
    CART_ITEMS,
)
