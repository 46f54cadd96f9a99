"""The star schema (thirteen dimensions, one bridge and eight facts) and its control tables."""

from datetime import date

from starforge.functions.money import MONEY_TYPE
from starforge.operators.validation import RULE, record_id
from starforge.sources import labels
from starforge.sources.tables import POLLED_AT, PRODUCTS, TIMESTAMP
from starforge.warehouse.table import (
    LabelReference,
    Origin,
    Reference,
    CollatedReference,
    Table,
    VersionReference,
)

# Inclusive date range of dim_date.
FIRST_DAY = date(2020, 1, 1)
LAST_DAY = date(2030, 12, 31)

# Validation rules that a row can fail during key resolution.
ORPHAN_KEY = "orphan_key"
DATE_NOT_IN_DIM = "date_not_in_dim"


def _label_dimension(entity: str, label_column: str, members: tuple[str, ...]) -> Table:
    return Table(
        f"dim_{entity}",
        {f"{entity}_key": "int", label_column: "string"},
        key=(label_column,),
        surrogate=f"{entity}_key",
        labels=members,
    )


DIM_DATE = Table(
    "dim_date",
    {
        "date_key": "int",
        "full_date": "date",
        "day_of_month": "int",
        "month_num": "int",
        "month_name": "string",
        "quarter": "int",
        "year": "int",
        "weekday_name": "string",
        "is_weekend": "boolean",
    },
    key=("full_date",),
    surrogate="date_key",
)

DIM_ORDER_STATUS = _label_dimension(
    "order_status", "status_name", labels.ORDER_STATUSES
)
DIM_PAYMENT_METHOD = _label_dimension(
    "payment_method", "method_name", labels.PAYMENT_METHODS
)
DIM_PAYMENT_STATUS = _label_dimension(
    "payment_status", "status_name", labels.PAYMENT_STATUSES
)
DIM_SHIPMENT_STATUS = _label_dimension(
    "shipment_status", "status_name", labels.SHIPMENT_STATUSES
)
DIM_RETURN_STATUS = _label_dimension(
    "return_status", "status_name", labels.RETURN_STATUSES
)

DIM_CUSTOMER = Table(
    "dim_customer",
    {
        "customer_key": "bigint",
        "user_id": "bigint",
        "email": "string",
        "full_name": "string",
        "registered_at": TIMESTAMP,
    },
    key=("user_id",),
    surrogate="customer_key",
    optional=("registered_at",),
    origin=Origin("customer", "shop_users", "user_id"),
)

DIM_SELLER = Table(
    "dim_seller",
    {
        "seller_key": "bigint",
        "user_id": "bigint",
        "email": "string",
        "full_name": "string",
    },
    key=("user_id",),
    surrogate="seller_key",
    origin=Origin("seller", "products", "user_id"),
)

DIM_GEOGRAPHY = Table(
    "dim_geography",
    {
        "geo_key": "bigint",
        "address_id": "bigint",
        "city": "string",
        "state": "string",
        "postal_code": "string",
        "country": "string",
    },
    key=("address_id",),
    surrogate="geo_key",
    origin=Origin("geography", "addresses", "address_id"),
)

DIM_COUPON = Table(
    "dim_coupon",
    {
        "coupon_key": "bigint",
        "coupon_id": "bigint",
        "code": "string",
        "discount_type": "string",
        "discount_value": MONEY_TYPE,
        "valid_from": TIMESTAMP,
        "valid_until": TIMESTAMP,
    },
    key=("coupon_id",),
    surrogate="coupon_key",
    optional=("valid_from", "valid_until"),
    origin=Origin("coupon", "coupons", "coupon_id"),
)

DIM_TAG = Table(
    "dim_tag",
    {"tag_key": "bigint", "tag_id": "bigint", "name": "string"},
    key=("tag_id",),
    surrogate="tag_key",
    origin=Origin("tag", "tags", "tag_id"),
)

DIM_CARRIER = Table(
    "dim_carrier",
    {"carrier_key": "bigint", "carrier_name": "string"},
    key=("carrier_name",),
    surrogate="carrier_key",
)

# A change to any of these creates a new SCD2 product version; seller and stock changes do not.
TRACKED_PRODUCT_COLUMNS = {
    "name": "string",
    "description": "string",
    "category_level1": "string",
    "category_level2": "string",
    "category_level3": "string",
    "current_price": MONEY_TYPE,
}

DIM_PRODUCT = Table(
    "dim_product",
    {
        "product_key": "bigint",
        "product_id": "bigint",
        **TRACKED_PRODUCT_COLUMNS,
        "effective_from": "date",
        "effective_to": "date",
        "is_current": "boolean",
    },
    key=("product_id", "effective_from"),
    surrogate="product_key",
    origin=Origin("product", "products", "product_id"),
)

CUSTOMER = Reference("customer", DIM_CUSTOMER, "user_id", "customer_key")
SELLER = Reference("seller", DIM_SELLER, "seller_id", "seller_key")
GEOGRAPHY = Reference("geography", DIM_GEOGRAPHY, "address_id", "ship_to_geo_key")
COUPON = Reference("coupon", DIM_COUPON, "coupon_id", "coupon_key")
TAG = Reference("tag", DIM_TAG, "tag_id", "tag_key")
PRODUCT = VersionReference("product", DIM_PRODUCT, "product_id", "product_key")
CARRIER = CollatedReference("carrier", DIM_CARRIER, "carrier_name", "carrier_key")


def _label_reference(dimension: Table) -> LabelReference:
    role = dimension.name.removeprefix("dim_")
    return LabelReference(role, dimension, role, dimension.surrogate)


BRIDGE_PRODUCT_TAG = Table(
    "bridge_product_tag",
    {"product_key": "bigint", "tag_key": "bigint"},
    key=("product_key", "tag_key"),
    references=(PRODUCT, TAG),
    origin=Origin("product_tag", "product_tags", record_id(["product_id", "tag_id"])),
)

# In fact tables, polled_at identifies the source snapshot that the row was last written from.

FACT_SALES = Table(
    "fact_sales",
    {
        "order_item_id": "bigint",
        "order_id": "bigint",
        "date_key": "int",
        "customer_key": "bigint",
        "seller_key": "bigint",
        "product_key": "bigint",
        "ship_to_geo_key": "bigint",
        "order_status_key": "int",
        "quantity": "bigint",
        "unit_price": MONEY_TYPE,
        "subtotal": MONEY_TYPE,
        "allocated_discount": MONEY_TYPE,
        POLLED_AT: TIMESTAMP,
    },
    key=("order_item_id",),
    optional=("allocated_discount",),
    references=(
        CUSTOMER,
        SELLER,
        GEOGRAPHY,
        _label_reference(DIM_ORDER_STATUS),
        PRODUCT,
    ),
    dates=("date_key",),
    origin=Origin("sales", "order_items", "order_item_id"),
)

FACT_ORDER_COUPON = Table(
    "fact_order_coupon",
    {
        "order_id": "bigint",
        "coupon_key": "bigint",
        "date_key": "int",
        "customer_key": "bigint",
        "discount_applied": MONEY_TYPE,
        POLLED_AT: TIMESTAMP,
    },
    key=("order_id", "coupon_key"),
    references=(CUSTOMER, COUPON),
    dates=("date_key",),
    # The date comes from the order, so an out-of-range date is logged under the order id only.
    origin=Origin(
        "order_coupon",
        "order_coupons",
        record_id(["order_id", f"IF({RULE} = '{DATE_NOT_IN_DIM}', NULL, coupon_id)"]),
    ),
)

FACT_PAYMENT = Table(
    "fact_payment",
    {
        "payment_id": "bigint",
        "order_id": "bigint",
        "provider_transaction_id": "string",
        "date_key": "int",
        "customer_key": "bigint",
        "payment_method_key": "int",
        "payment_status_key": "int",
        "amount": MONEY_TYPE,
        POLLED_AT: TIMESTAMP,
    },
    key=("payment_id",),
    unique="provider_transaction_id",
    references=(
        CUSTOMER,
        _label_reference(DIM_PAYMENT_METHOD),
        _label_reference(DIM_PAYMENT_STATUS),
    ),
    dates=("date_key",),
    origin=Origin("payment", "payments", "payment_id"),
)

_MILESTONES = (
    "shipped_date_key",
    "estimated_delivery_date_key",
    "actual_delivery_date_key",
)
_LAGS = ("days_to_ship", "days_to_deliver", "days_late")

FACT_SHIPMENT = Table(
    "fact_shipment",
    {
        "shipment_id": "bigint",
        "order_id": "bigint",
        "tracking_number": "string",
        "customer_key": "bigint",
        "ship_to_geo_key": "bigint",
        "carrier_key": "bigint",
        "shipment_status_key": "int",
        **dict.fromkeys(_MILESTONES + _LAGS, "int"),
        POLLED_AT: TIMESTAMP,
    },
    key=("shipment_id",),
    optional=_MILESTONES + _LAGS,
    references=(CUSTOMER, GEOGRAPHY, CARRIER, _label_reference(DIM_SHIPMENT_STATUS)),
    dates=_MILESTONES,
    origin=Origin("shipment", "shipments", "shipment_id"),
)

FACT_RETURN = Table(
    "fact_return",
    {
        "return_id": "bigint",
        "order_item_id": "bigint",
        "date_key": "int",
        "customer_key": "bigint",
        "product_key": "bigint",
        "seller_key": "bigint",
        "return_status_key": "int",
        "reason": "string",
        "refund_amount": MONEY_TYPE,
        POLLED_AT: TIMESTAMP,
    },
    key=("return_id",),
    references=(CUSTOMER, SELLER, _label_reference(DIM_RETURN_STATUS), PRODUCT),
    dates=("date_key",),
    origin=Origin("return", "item_returns", "return_id"),
)

FACT_REVIEW = Table(
    "fact_review",
    {
        "review_id": "bigint",
        "order_item_id": "bigint",
        "date_key": "int",
        "customer_key": "bigint",
        "product_key": "bigint",
        "rating": "int",
        POLLED_AT: TIMESTAMP,
    },
    key=("review_id",),
    unique="order_item_id",
    references=(CUSTOMER, PRODUCT),
    dates=("date_key",),
    origin=Origin("review", "product_reviews", "review_id"),
)

# Inventory and carts are keyed by product, not version, so a price change cannot duplicate a row.

FACT_INVENTORY_DAILY = Table(
    "fact_inventory_daily",
    {
        "date_key": "int",
        "product_id": "bigint",
        "product_key": "bigint",
        "seller_key": "bigint",
        "stock_quantity": "bigint",
        POLLED_AT: TIMESTAMP,
    },
    key=("date_key", "product_id"),
    period_span=100,
    references=(SELLER, PRODUCT),
    dates=("date_key",),
    origin=Origin("inventory", "products", "product_id"),
)

FACT_CART_ITEM = Table(
    "fact_cart_item",
    {
        "cart_id": "bigint",
        "product_id": "bigint",
        "product_key": "bigint",
        "date_key": "int",
        "customer_key": "bigint",
        "quantity": "bigint",
        POLLED_AT: TIMESTAMP,
    },
    key=("cart_id", "product_id"),
    references=(CUSTOMER, PRODUCT),
    dates=("date_key",),
    origin=Origin("cart_item", "cart_items", record_id(["cart_id", "product_id"])),
)

STATIC_DIMENSIONS = (
    DIM_DATE,
    DIM_ORDER_STATUS,
    DIM_PAYMENT_METHOD,
    DIM_PAYMENT_STATUS,
    DIM_SHIPMENT_STATUS,
    DIM_RETURN_STATUS,
)
SCD1_DIMENSIONS = (DIM_CUSTOMER, DIM_SELLER, DIM_GEOGRAPHY, DIM_COUPON, DIM_TAG)
DIMENSIONS = (*STATIC_DIMENSIONS, *SCD1_DIMENSIONS, DIM_CARRIER, DIM_PRODUCT)
FACTS = (
    FACT_SALES,
    FACT_ORDER_COUPON,
    FACT_PAYMENT,
    FACT_SHIPMENT,
    FACT_RETURN,
    FACT_REVIEW,
    FACT_INVENTORY_DAILY,
    FACT_CART_ITEM,
)
TRANSACTION_FACTS = tuple(fact for fact in FACTS if fact is not FACT_INVENTORY_DAILY)
STAR_TABLES = (*DIMENSIONS, BRIDGE_PRODUCT_TAG, *FACTS)
LOADED_TABLES = tuple(table for table in STAR_TABLES if table not in STATIC_DIMENSIONS)

REJECTED_ROWS = Table(
    "rejected_rows",
    {
        "run_id": "bigint",
        "source_table": "string",
        "source_id": "string",
        "rule_name": "string",
        "reason": "string",
    },
)

TABLE_METRICS = Table(
    "table_metrics",
    {
        "run_id": "bigint",
        "stage": "string",
        "table_name": "string",
        "rows_in": "bigint",
        "rows_out": "bigint",
        "rows_rejected": "bigint",
        "rows_inserted": "bigint",
        "rows_updated": "bigint",
        "rows_stored": "bigint",
        "duration_sec": "double",
        "rows_per_sec": "double",
    },
)

BACKLOG_MANIFEST = Table(
    "backlog_manifest",
    {
        "run_id": "bigint",
        "source_table": "string",
        "watermark": "bigint",
        "pending_rows": "bigint",
        "max_id": "bigint",
    },
)

# Latest state of each product, with fingerprints in place of its text columns.
PRODUCT_INDEX = Table(
    "product_index",
    {
        "id": "bigint",
        "category_id": "bigint",
        "seller_id": "bigint",
        "current_price": MONEY_TYPE,
        "stock_quantity": "bigint",
        "tags": PRODUCTS.fields["tags"],
        POLLED_AT: TIMESTAMP,
        "fingerprint": "bigint",
        "link_fingerprint": "bigint",
    },
    key=("id",),
)

# Raw source definition of each coupon, before any cleaning.
COUPON_INDEX = Table(
    "coupon_index",
    {
        "coupon_id": "bigint",
        "code": "string",
        "discount_type": "string",
        "discount_value": MONEY_TYPE,
        "valid_from": TIMESTAMP,
        "valid_until": TIMESTAMP,
    },
    key=("coupon_id",),
)

# Load outcome of a source record: 'loaded', or the rule that it failed and the reason.
OUTCOME_COLUMNS = dict.fromkeys(
    ("source_table", "source_id", "fact_table", "outcome", "reason"), "string"
)

RETRIED_RECORDS = Table(
    "retried_records", {"run_id": "bigint", **OUTCOME_COLUMNS, "cause": "string"}
)

CONTROL_TABLES = (
    REJECTED_ROWS,
    RETRIED_RECORDS,
    TABLE_METRICS,
    BACKLOG_MANIFEST,
    PRODUCT_INDEX,
    COUPON_INDEX,
)
