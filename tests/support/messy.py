"""Generate random shop data with frequent, overlapping data quality issues.

All values are synthetic, and invalid values are intentional. IDs include zero and negative
numbers, any column may change between polls, and poll timestamps coincide with run times.
"""

from datetime import datetime, timedelta
from decimal import Decimal
from random import Random

from starforge.sources import labels, tables
from tests.support.shop import Shop

POLL_TIMESTAMPS = [
    datetime(2025, 12, 30, 8),
    datetime(2026, 1, 31, 23, 59),
    datetime(2026, 2, 1),
    datetime(2026, 2, 1, 9),
    datetime(2026, 2, 28, 23, 59),
    datetime(2026, 3, 1),
    datetime(2026, 3, 1, 0, 1),
    datetime(2026, 3, 8, 2, 30),
    datetime(2026, 3, 8, 7, 0, 59, 999999),
    datetime(2026, 3, 31, 6),
    datetime(2026, 3, 31, 6, 1),
    datetime(2026, 3, 31, 23, 59),
]
OUT_OF_RANGE_TIMESTAMPS = [
    None,
    datetime(1899, 12, 31),
    datetime(2019, 12, 31, 23, 59),
    datetime(2031, 1, 1),
]
NAMES = [
    None,
    "",
    " \t",
    "N/A",
    "Oak",
    "oak",
    "OAK",
    "ÉLAN VITAL ",
    "o'neil-3rd",
    "McKay",
]
CARRIERS = [None, " ", "DHL", "dhl", "Öko Post", "oko  post", "ÖKO POST", "OkoPost"]
AMOUNTS = [
    None,
    "n/a",
    "12,50",
    "-0.004",
    "-1",
    "1e10",
    "2.665",
    " 2675e-3\n",
    ".5",
    "5.",
]


class _RandomValueGenerator(Random):
    def mostly(self, default, *edge_cases):
        return self.choice(edge_cases) if self.random() < 0.12 else default

    def reference(self, parent_count: int) -> int:
        """Return a skewed foreign key: about a third are 1, and one value has no parent row."""
        return 1 if self.random() < 0.3 else self.randrange(-1, parent_count + 1)

    def cents(self, upper_bound: int) -> Decimal:
        return Decimal(self.mostly(self.randrange(upper_bound), 0, -150)) / 100

    def moment(self) -> datetime:
        hours = self.choice([0, 1, 24, 72, 73, 24 * 7, 24 * 8, -24 * 14, -24 * 364])
        return self.choice(POLL_TIMESTAMPS) + timedelta(hours=hours)

    def business_date(self) -> datetime | None:
        return self.mostly(self.moment(), *OUT_OF_RANGE_TIMESTAMPS)

    def label(self, valid_labels: tuple[str, ...]) -> str | None:
        label = self.choice(valid_labels)
        return self.mostly(
            self.mostly(label, f"\u3000{label.upper()}\x1f"), None, "In Transit"
        )


def _values(table: tables.SourceTable, rng: _RandomValueGenerator) -> dict:
    match table:
        case tables.USERS:
            email = rng.mostly(
                f"Ü{rng.randrange(40)}@example.com ", None, "nobody", "@"
            )
            created_at = rng.business_date()
            return {
                "email": email,
                "full_name": rng.choice(NAMES),
                "created_at": created_at,
            }
        case tables.ADDRESSES:
            text_fields = {
                name: rng.choice(NAMES) for name in ("address_line1", "city", "state")
            }
            location = {
                "postal_code": rng.mostly("012", " 012", None),
                "country": rng.choice(NAMES),
            }
            return {"user_id": rng.reference(25), **text_fields, **location}
        case tables.CATEGORIES:
            parent_id = rng.mostly(rng.randrange(-1, 15), None)
            return {"parent_category_id": parent_id, "name": rng.choice(NAMES)}
        case tables.PRODUCTS:
            tag = {
                "tag_id": rng.mostly(rng.randrange(30), None),
                "name": rng.choice(NAMES),
            }
            return {
                "category_id": rng.reference(14),
                "seller_id": rng.reference(25),
                "name": rng.choice(["Cup", " Cup", "cup", None]),
                "description": rng.choice(["Cup", "", None]),
                "current_price": rng.choice(
                    ["1.00", "2.50", "2.50", "0.00", "-1.00", None]
                ),
                "stock_quantity": rng.mostly(rng.randrange(3), None, -1),
                "version": rng.randrange(2),
                "tags": rng.mostly(
                    [tag, {"tag_id": 1, "name": tag["name"]}], None, [], [None]
                ),
            }
        case tables.ORDERS:
            return {
                "user_id": rng.reference(25),
                "shipping_address_id": rng.reference(25),
                "order_date": rng.business_date(),
                "total_amount": rng.cents(5000),
                "status": rng.label(labels.ORDER_STATUSES),
            }
        case tables.ORDER_ITEMS:
            quantity = rng.mostly(2, 0, -1)
            price = rng.cents(900)
            return {
                "order_id": rng.reference(90),
                "product_id": rng.reference(25),
                ("quantity", "unit_price", "subtotal"): rng.mostly(
                    (quantity, price, quantity * price),
                    (None, 1, 1),
                    (1, 1, None),
                    (3, 1, 1),
                ),
            }
        case tables.ORDER_COUPONS:
            coupon = {
                "code": rng.choice(NAMES),
                "discount_type": rng.label(labels.DISCOUNT_TYPES),
                "discount_value": rng.mostly(rng.cents(20000), None),
                "valid_from": rng.mostly(POLL_TIMESTAMPS[2], None),
                "valid_until": rng.business_date(),
            }
            amount = rng.mostly(rng.cents(700), None)
            return {"discount_applied": amount, "coupon": rng.mostly(coupon, None)}
        case tables.PAYMENTS:
            return {
                "order_id": rng.reference(90),
                "payment_method": rng.label(labels.PAYMENT_METHODS),
                "provider_transaction_id": rng.mostly(
                    f"tx{rng.randrange(150)} ", None, "TX1"
                ),
                "amount": rng.choice([str(rng.cents(5000)), rng.choice(AMOUNTS)]),
                "payment_date": rng.business_date(),
                "status": rng.label(labels.PAYMENT_STATUSES),
            }
        case tables.SHIPMENTS:
            date_columns = (
                "shipped_date",
                "estimated_delivery_date",
                "actual_delivery_date",
            )
            return {
                "order_id": rng.reference(90),
                "carrier_name": rng.choice(CARRIERS),
                "tracking_number": rng.choice(NAMES),
                **{
                    name: rng.mostly(rng.business_date(), None) for name in date_columns
                },
                "status": rng.label(labels.SHIPMENT_STATUSES),
            }
        case tables.RETURNS:
            return {
                "order_item_id": rng.reference(400),
                "reason": rng.choice(NAMES),
                "return_date": rng.business_date(),
                "refund_amount": rng.mostly(rng.cents(400), None),
                "status": rng.label(labels.RETURN_STATUSES),
            }
        case tables.REVIEWS:
            return {
                "user_id": rng.reference(25),
                "product_id": rng.reference(25),
                "order_item_id": rng.reference(400),
                "rating": rng.mostly(rng.randrange(1, 6), None, 0, 6),
                "comment": rng.choice(NAMES),
                "created_at": rng.business_date(),
            }
        case tables.CART_ITEMS:
            user_id = rng.mostly(rng.reference(25), None)
            return {
                "user_id": user_id,
                "quantity": rng.mostly(rng.randrange(1, 4), None, 0),
            }


_RECORD_COUNTS = {
    tables.USERS: 25,
    tables.ADDRESSES: 25,
    tables.CATEGORIES: 14,
    tables.PRODUCTS: 25,
    tables.ORDERS: 90,
    tables.ORDER_ITEMS: 400,
    tables.ORDER_COUPONS: 90,
    tables.PAYMENTS: 120,
    tables.SHIPMENTS: 120,
    tables.RETURNS: 120,
    tables.REVIEWS: 60,
    tables.CART_ITEMS: 150,
}


def generate_messy_shop(seed: int) -> Shop:
    rng, shop = _RandomValueGenerator(seed), Shop()
    for table, count in _RECORD_COUNTS.items():
        # Stop category updates at a random poll to cover runs with and without hierarchy changes.
        poll_times = (
            POLL_TIMESTAMPS[: rng.randrange(5, 12)]
            if table is tables.CATEGORIES
            else POLL_TIMESTAMPS
        )
        for record_id in range(-1, count):
            key = (
                (record_id,) if len(table.key) == 1 else (record_id // 2, record_id % 9)
            )
            start_index = max(record_id, 0) * len(poll_times) // count
            _add_history(
                shop,
                table,
                key,
                poll_times[rng.mostly(start_index, len(poll_times) - 1) :],
                rng,
            )
        rng.shuffle(shop.rows[table])
    return shop


def _add_history(
    shop: Shop,
    table: tables.SourceTable,
    key: tuple,
    poll_times: list[datetime],
    rng: _RandomValueGenerator,
) -> None:
    probability = 0.7 if table is tables.PRODUCTS else 0.2
    versions = [_values(table, rng)]
    for polled_at in [
        poll_times[0],
        *(ts for ts in poll_times[1:] if rng.random() < probability),
    ]:
        updates = {
            name: value
            for name, value in _values(table, rng).items()
            if rng.random() < 0.3
        }
        versions.append(rng.mostly(versions[-1] | updates, *versions[-2:]))
        row = dict(zip(table.key, key))
        for name, value in versions[-1].items():
            row |= dict(zip(name, value)) if isinstance(name, tuple) else {name: value}
        if table is tables.CART_ITEMS:
            delay = timedelta(seconds=rng.choice([0, 0.5, 300, 300.5, 86400]))
            row["added_at"] = rng.mostly(
                rng.choice([polled_at, poll_times[0]]) - delay,
                *OUT_OF_RANGE_TIMESTAMPS[:3],
            )
        for _ in range(rng.mostly(1, 2, 3)):
            shop.add(table, **row, polled_at=polled_at)
