"""In-memory reference warehouse, indexed by natural key, for verifying runs end to end.

Validation results come from running the plain SQL over all data visible to a run. The model adds
what the SQL does not cover: incremental record selection and the state carried between runs.
"""

from collections import defaultdict
from datetime import date, timedelta

from starforge.sources import tables
from starforge.timeline import Tick
from tests.support.compare import DuckDbReference
from tests.support.shop import Shop

FIRST, LAST = date(1900, 1, 1), date(9999, 12, 31)
OPEN_STATUSES = {
    "Pending",
    "Processed",
    "Shipped",
    "Preparing",
    "In_Transit",
    "Requested",
    "Approved",
}

# Fact table -> (cleaning step, source table, key columns, measure).
FACTS = {
    "fact_sales": ("sales", "order_items", ("order_item_id",), "subtotal"),
    "fact_order_coupon": (
        "order_coupons",
        "order_coupons",
        ("order_id", "coupon_id"),
        "discount_applied",
    ),
    "fact_payment": ("payments", "payments", ("payment_id",), "amount"),
    "fact_shipment": ("shipments", "shipments", ("shipment_id",), "days_late"),
    "fact_return": ("returns", "item_returns", ("return_id",), "refund_amount"),
    "fact_review": ("reviews", "product_reviews", ("review_id",), "rating"),
    "fact_inventory_daily": (
        "inventory",
        "products",
        ("date_key", "product_id"),
        "stock_quantity",
    ),
    "fact_cart_item": (
        "cart_items",
        "cart_items",
        ("cart_id", "product_id"),
        "quantity",
    ),
}
# SCD Type 1 dimensions: (table, cleaning step, source name in the reject log).
_DIMENSIONS = [
    ("dim_customer", "customers", "shop_users"),
    ("dim_seller", "sellers", "products"),
    ("dim_geography", "geography", "addresses"),
    ("dim_coupon", "coupons", "coupons"),
    ("dim_tag", "tags", "tags"),
]
_UNIQUE_COLUMN_BY_FACT = {
    "fact_payment": "provider_transaction_id",
    "fact_review": "order_item_id",
}
_DIMENSION_BY_KEY = {
    "user_id": "dim_customer",
    "seller_id": "dim_seller",
    "address_id": "dim_geography",
    "coupon_id": "dim_coupon",
    "tag_id": "dim_tag",
}


def build_ledger_entry(fact: str, row: dict) -> tuple:
    *_, key_columns, measure = FACTS[fact]
    status = next((row[name] for name in row if name.endswith("_status")), None)
    amount = (
        row[measure] - row["allocated_discount"]
        if fact == "fact_sales"
        else row[measure]
    )
    date_key = row.get("date_key", row.get("shipped_date_key"))
    return (
        fact,
        _join_key_parts(row[name] for name in key_columns),
        date_key,
        status,
        row.get("product_from"),
        amount,
    )


class WarehouseModel:
    def __init__(self, shop: Shop, ticks: tuple[Tick, ...] = ()):
        self._shop = shop
        self._previous: Shop | None = None
        self._cart_time = self._stock_date = None
        self.tables: dict[str, dict] = defaultdict(dict)
        self.rejects: set[tuple] = set()
        self.stock_read: list[list[dict]] = []
        self.history: list[dict[str, dict]] = [defaultdict(dict)]
        for tick in ticks:
            self.run(tick)

    def ledger(self) -> list[tuple]:
        return [
            build_ledger_entry(fact, row)
            for fact in FACTS
            for row in self.tables[fact].values()
        ]

    def run(self, tick: Tick) -> None:
        snapshot = self._shop.as_of(tick.as_of)
        reference = DuckDbReference(snapshot)
        filters = self._selection(snapshot, tick.run_date)

        def read_batch(step: str) -> list[dict]:
            rows = reference.records(f"clean_{step}")
            if step not in filters:
                return rows
            columns, keys = filters[step]
            return [row for row in rows if tuple(row[name] for name in columns) in keys]

        for table, step, source in _DIMENSIONS:
            for row in read_batch(step):
                natural_key = next(iter(row.values()))
                if self._accept(source, [natural_key], row["rule_name"]):
                    self.tables[table][natural_key] = row
        for row in read_batch("products"):
            if self._accept("products", [row["product_id"]], row.pop("rule_name")):
                self._version(row, tick.run_date)
        for row in read_batch("product_tags"):
            bridge_key = (
                row["product_id"],
                self._version_on(row["product_id"], 99991231),
                row["tag_id"],
            )
            rule = (
                None
                if bridge_key[1] and bridge_key[2] in self.tables["dim_tag"]
                else "orphan_key"
            )
            if self._accept("product_tags", bridge_key[::2], rule):
                self.tables["bridge_product_tag"][bridge_key] = True
        for fact, (step, *_) in FACTS.items():
            rows = read_batch(step)
            if step == "inventory":
                rows = [
                    row | {"date_key": int(f"{tick.run_date:%Y%m%d}")} for row in rows
                ]
                self.stock_read.append(rows)
            self._load_fact(fact, rows)
        self._previous, self._stock_date = snapshot, tick.run_date
        self.history.append(
            defaultdict(dict, {k: dict(v) for k, v in self.tables.items()})
        )

    def retry(self, run_date: date) -> list[tuple]:
        """Reprocess quarantined records and return each with its cause, outcome and measure."""
        reference = DuckDbReference(self._shop)
        report = []
        quarantined = {
            (source, source_id)
            for source, source_id, rule in self.rejects
            if "orphan" in rule
        }
        for table, step, _ in _DIMENSIONS:
            for row in reference.records(f"clean_{step}"):
                if not row["rule_name"]:
                    self.tables[table].setdefault(next(iter(row.values())), row)
        for row in reference.records("clean_products"):
            if not row.pop("rule_name") and not self._version_on(
                row["product_id"], 99991231
            ):
                self._version(row, run_date)
        for fact, (step, source, key_columns, _) in FACTS.items():
            rows = {
                _join_key_parts(map(row.get, key_columns)): row
                for row in reference.records(f"clean_{step}")
            }
            causes = {
                source_id: "quarantined"
                for source_id in rows
                if (source, source_id) in quarantined
            }
            if fact == "fact_sales":
                order_ids = {rows[source_id]["order_id"] for source_id in causes}
                siblings = [
                    source_id
                    for source_id in rows
                    if rows[source_id]["order_id"] in order_ids
                ]
                causes = dict.fromkeys(siblings, "sibling") | causes
            rule_by_key = self._load_fact(
                fact, [rows[source_id] for source_id in causes]
            )
            for natural_key, rule in rule_by_key.items():
                source_id, stored = _join_key_parts(natural_key), self.tables[fact].get(
                    natural_key
                )
                measure = stored and build_ledger_entry(fact, stored)[-1]
                report.append(
                    (fact, source_id, causes[source_id], rule or "loaded", measure)
                )
        return report

    def backfill(self) -> None:
        """Rebuild the product history, load all records, and re-resolve keys of stored facts."""
        reference = DuckDbReference(self._shop)
        for table, *_ in _DIMENSIONS:
            self.tables[table] |= {
                next(iter(r.values())): r for r in reference.records(f"{table}_load")
            }
        versions = reference.records("dim_product_load")
        self.tables["dim_product"] = {
            (r["product_id"], r["effective_from"]): r for r in versions
        }
        for fact, (step, *_) in FACTS.items():
            statement = f"{fact}_load" if step == "inventory" else f"clean_{step}"
            self._load_fact(
                fact,
                [{"rule_name": None} | row for row in reference.records(statement)],
            )
            for row in self.tables[fact].values():
                self._resolve(row)

    def _selection(self, snapshot: Shop, run_date: date) -> dict[str, tuple]:
        """Return a (columns, keys) filter per cleaning step. Steps without one read all rows."""
        watermark = self._cart_time
        previous = self._previous
        cart_items = snapshot.current(tables.CART_ITEMS)
        timestamps = [watermark, *(row["added_at"] for row in cart_items)]
        self._cart_time = max(filter(None, timestamps), default=None)
        if previous is None:
            return {}

        def select_new_or_open(
            table: tables.SourceTable, column: str, fact: str = ""
        ) -> tuple:
            max_seen_id = max(
                (row["id"] for row in previous.rows[table]), default=float("-inf")
            )
            ids = {row["id"] for row in snapshot.rows[table] if row["id"] > max_seen_id}
            stored = self.tables.get(fact, {}).values()
            ids |= {
                row[column]
                for row in stored
                if build_ledger_entry(fact, row)[3] in OPEN_STATUSES
            }
            return (column,), {(record_id,) for record_id in ids}

        def get_changed_rows(table: tables.SourceTable) -> list[dict]:
            ignored = {"polled_at": None, "tags": None}
            previous_rows = [row | ignored for row in previous.current(table)]
            return [
                row
                for row in snapshot.current(table)
                if row | ignored not in previous_rows
            ]

        categories_changed = bool(get_changed_rows(tables.CATEGORIES))
        products = (
            snapshot.current(tables.PRODUCTS)
            if categories_changed
            else get_changed_rows(tables.PRODUCTS)
        )
        order_filter = select_new_or_open(tables.ORDERS, "order_id", "fact_sales")
        filters = {
            "customers": select_new_or_open(tables.USERS, "user_id"),
            "geography": select_new_or_open(tables.ADDRESSES, "address_id"),
            "sellers": (("user_id",), {(row["seller_id"],) for row in products}),
            "products": (("product_id",), {(row["id"],) for row in products}),
            "sales": order_filter,
            "order_coupons": order_filter,
            "payments": select_new_or_open(
                tables.PAYMENTS, "payment_id", "fact_payment"
            ),
            "shipments": select_new_or_open(
                tables.SHIPMENTS, "shipment_id", "fact_shipment"
            ),
            "returns": select_new_or_open(tables.RETURNS, "return_id", "fact_return"),
            "reviews": select_new_or_open(tables.REVIEWS, "review_id"),
        }
        if run_date == self._stock_date:
            filters["inventory"] = filters["products"]
        if watermark:
            cutoff = watermark - timedelta(minutes=5)
            recent = [
                row
                for row in cart_items
                if row["added_at"] and row["added_at"] >= cutoff
            ]
            keys = {(row["cart_id"], row["product_id"]) for row in recent}
            filters["cart_items"] = tables.CART_ITEMS.key, keys
        return filters

    def _accept(self, source: str, key_parts, rule: str | None) -> bool:
        if rule:
            self.rejects.add((source, _join_key_parts(key_parts), rule))
        return rule is None

    def _version(self, row: dict, run_date: date) -> None:
        versions = self.tables["dim_product"]
        product_id = row["product_id"]
        current_from = self._version_on(product_id, 99991231)
        if current_from and row.items() <= versions[product_id, current_from].items():
            return
        if current_from:
            expiry = {"effective_to": run_date - timedelta(days=1), "is_current": False}
            versions[product_id, current_from] = (
                versions[product_id, current_from] | expiry
            )
        effective_from = run_date if current_from else FIRST
        validity = {
            "effective_from": effective_from,
            "effective_to": LAST,
            "is_current": True,
        }
        versions[product_id, effective_from] = row | validity

    def _version_on(self, product_id: int, date_key: int) -> date | None:
        start_dates = [
            start
            for stored_id, start in self.tables["dim_product"]
            if stored_id == product_id
        ]
        return max(
            (day for day in start_dates if int(f"{day:%Y%m%d}") <= date_key),
            default=None,
        )

    def _load_fact(self, fact: str, rows: list[dict]) -> dict[tuple, str | None]:
        _, source, key_columns, _ = FACTS[fact]
        stored = self.tables[fact]
        unique_column = _UNIQUE_COLUMN_BY_FACT.get(fact)
        rule_by_key = {}
        key_by_value = {
            row[unique_column]: key for key, row in stored.items() if unique_column
        }
        for row in sorted(rows, key=lambda row: row[key_columns[0]]):
            key = tuple(row[name] for name in key_columns)
            rule = row.pop("rule_name") or self._resolve(row)
            if (
                not rule
                and unique_column
                and key_by_value.setdefault(row[unique_column], key) != key
            ):
                rule = "dedup"
            key_parts = [row[name] for name in key_columns if name != "date_key"]
            if (fact, rule) == ("fact_order_coupon", "date_not_in_dim"):
                key_parts = key_parts[:1]
            if self._accept(source, key_parts, rule):
                stored[key] = row
            rule_by_key[key] = rule
        return rule_by_key

    def _resolve(self, row: dict) -> str | None:
        if "carrier_name" in row:
            row["carrier_name"] = row["carrier_name"].lower().replace("ö", "o")
            self.tables["dim_carrier"][row["carrier_name"]] = True
        if "product_id" in row:
            row["product_from"] = self._version_on(row["product_id"], row["date_key"])
        foreign_keys = _DIMENSION_BY_KEY.keys() & row.keys()
        matches = [
            row[name] in self.tables[_DIMENSION_BY_KEY[name]] for name in foreign_keys
        ]
        if not all(matches) or not row.get("product_from", True):
            return "orphan_key"
        date_keys = [
            row[name] for name in row if name.endswith("date_key") and row[name]
        ]
        return (
            None
            if all(20200101 <= key <= 20301231 for key in date_keys)
            else "date_not_in_dim"
        )


def _join_key_parts(parts) -> str:
    return "-".join(map(str, parts))
