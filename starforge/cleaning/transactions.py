"""Clean and validate order lines, order coupons, payments, shipments, returns, reviews and carts.

Where applicable, results include `day`, the date used to look up the product version. Parent
columns are propagated to child rows, so keys resolved once per order need no per-child lookup.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.functions.dates import date_key
from starforge.functions.money import parse_money
from starforge.functions.text import (
    canonical_label,
    fold_case_and_accents,
    fill_unknown,
    normalize_name,
    normalize_whitespace,
)
from starforge.operators.allocation import Allocation
from starforge.operators.joins import lookup
from starforge.operators.validation import Rule, valid_rows, apply_rules
from starforge.runtime.scratch import materialize
from starforge.sources import labels
from starforge.sources.tables import POLLED_AT

MILESTONE_COLUMNS = ("shipped_date", "estimated_delivery_date", "actual_delivery_date")


def _required_columns_rule(rule_name: str, *columns: str) -> Rule:
    null_names_sql = ", ".join(
        f"IF({name} IS NULL, '{name}', NULL)" for name in columns
    )
    any_null_sql = " OR ".join(f"{name} IS NULL" for name in columns)
    return Rule(
        rule_name,
        any_null_sql,
        "missing or unreadable: %s",
        [f"concat_ws(', ', {null_names_sql})"],
    )


def _order_exists_rule(rule_name: str = "orphan") -> Rule:
    return Rule(
        rule_name, "order_polled_at IS NULL", "order %s does not exist", ["order_id"]
    )


_PRODUCT_EXISTS_RULE = Rule(
    "orphan", "seller_id IS NULL", "product %s does not exist", ["product_id"]
)

ORDER_STATUS_AND_DATE_RULE = _required_columns_rule(
    "type_cast", "order_status", "order_day"
)

LINE_RULES = [
    _order_exists_rule(),
    _PRODUCT_EXISTS_RULE,
    _required_columns_rule("type_cast", "unit_price", "subtotal", "quantity"),
    ORDER_STATUS_AND_DATE_RULE,
    Rule(
        "subtotal_rule",
        "subtotal != quantity * unit_price",
        "%s at %s does not make %s",
        ["quantity", "unit_price", "subtotal"],
    ),
]

_DISCOUNT_ALLOCATION = Allocation(
    group="order_id",
    key="order_item_id",
    amount="order_discount",
    weight="subtotal",
    share="allocated_discount",
)

ORDER_COUPON_RULES = [
    _order_exists_rule("orphan_or_amount"),
    _required_columns_rule("orphan_or_amount", "order_day", "discount_applied"),
    Rule(
        "orphan_or_amount",
        "discount_applied < 0",
        "the discount is %s",
        ["discount_applied"],
    ),
]

PAYMENT_RULES = [
    _order_exists_rule(),
    _required_columns_rule("mapping", "payment_method", "payment_status"),
    Rule(
        "type_cast",
        "coalesce(amount < 0, true)",
        "the amount reads '%s'",
        ["raw_amount"],
    ),
    _required_columns_rule("type_cast", "payment_date"),
    Rule("type_cast", "provider_transaction_id = ''", "the transaction id is blank"),
]

SHIPMENT_RULES = [
    _order_exists_rule(),
    _required_columns_rule("mapping", "shipment_status"),
    Rule(
        "delivery_before_ship",
        "days_to_deliver < 0",
        "delivered %s but shipped %s",
        ["actual_delivery_date", "shipped_date"],
    ),
]

RETURN_RULES = [
    Rule(
        "orphan", "order_id IS NULL", "order line %s does not exist", ["order_item_id"]
    ),
    _order_exists_rule(),
    _PRODUCT_EXISTS_RULE,
    _required_columns_rule(
        "type_cast", "return_status", "refund_amount", "return_date"
    ),
    Rule(
        "refund_rule",
        "refund_amount < 0 OR refund_amount > subtotal",
        "a refund of %s on a line worth %s",
        ["refund_amount", "subtotal"],
    ),
]

REVIEW_RULES = [
    Rule(
        "rating_rule",
        "rating IS NULL OR rating NOT BETWEEN 1 AND 5",
        "rated %s",
        ["rating"],
    ),
    _required_columns_rule("type_cast", "created_at"),
]

CART_ITEM_RULES = [
    Rule("orphan", "user_id IS NULL", "cart %s does not exist", ["cart_id"]),
    _required_columns_rule("quantity_rule", "added_at", "quantity"),
    Rule("quantity_rule", "quantity <= 0", "the quantity is %s", ["quantity"]),
]


def select_order_headers(orders: DataFrame) -> DataFrame:
    """Select the order columns joined onto lines, coupons, payments, shipments and returns."""
    return orders.selectExpr(
        "id AS order_id",
        "user_id",
        "shipping_address_id AS address_id",
        "date(order_date) AS order_day",
        "status AS order_status",
        f"{POLLED_AT} AS order_polled_at",
    ).withColumn("order_status", canonical_label("order_status", labels.ORDER_STATUSES))


def select_product_sellers(products: DataFrame) -> DataFrame:
    """Select the product-to-seller mapping joined onto order lines."""
    return products.selectExpr("id AS product_id", "seller_id")


def with_discounts(headers: DataFrame, order_coupons: DataFrame) -> DataFrame:
    """Materialize orders with `order_discount`, the sum of all applied coupons, valid or not."""
    total = F.expr("coalesce(sum(discount_applied), 0) AS order_discount")
    discounts = order_coupons.groupBy("order_id").agg(total)
    return materialize(headers.join(discounts, "order_id", "left"))


def clean_order_lines(
    lines: DataFrame, headers: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Join order lines to their order and seller, then validate them.

    Cancelled orders and zero or negative lines pass validation.
    """
    projected = lines.selectExpr(
        "id AS order_item_id",
        "order_id",
        "product_id",
        "quantity",
        "unit_price",
        "subtotal",
    )
    joined = lookup(lookup(projected, sellers, "product_id"), headers, "order_id")
    return apply_rules(_with_order_poll_time(joined), LINE_RULES)


def clean_sales(lines: DataFrame, headers: DataFrame, sellers: DataFrame) -> DataFrame:
    """Clean order lines and compute `allocated_discount` for the valid ones.

    `headers` must come from `with_discounts`. If an order's subtotals sum to nearly zero, a share
    can overflow the money type. The share is then null and the line remains valid.
    """
    # Allocation materializes and shuffles the lines, so add the order-derived columns afterwards.
    cleaned = clean_order_lines(lines, headers, sellers).drop(
        "day", "date_key", POLLED_AT
    )
    return _with_order_poll_time(_DISCOUNT_ALLOCATION.apply(cleaned))


def clean_order_coupons(order_coupons: DataFrame, headers: DataFrame) -> DataFrame:
    """Validate order coupons, taking the date and customer from the parent order."""
    projected = order_coupons.select("order_id", "coupon_id", "discount_applied")
    return apply_rules(
        _with_order_poll_time(lookup(projected, headers, "order_id")),
        ORDER_COUPON_RULES,
    )


def clean_payments(payments: DataFrame, headers: DataFrame) -> DataFrame:
    """Normalize labels, parse amounts and validate payments, including failed and pending ones."""
    cleaned = payments.withColumnsRenamed(
        {"id": "payment_id", "amount": "raw_amount"}
    ).withColumns(
        {
            "payment_method": canonical_label("payment_method", labels.PAYMENT_METHODS),
            "payment_status": canonical_label("status", labels.PAYMENT_STATUSES),
            "provider_transaction_id": normalize_whitespace("provider_transaction_id"),
            "amount": parse_money("raw_amount"),
        }
    )
    return apply_rules(
        _with_date_columns(lookup(cleaned, headers, "order_id"), "payment_date"),
        PAYMENT_RULES,
    )


def clean_shipments(shipments: DataFrame, headers: DataFrame) -> DataFrame:
    """Clean shipments, adding the three milestone date keys and signed lags in calendar days."""
    renamed = shipments.withColumnsRenamed(
        {"id": "shipment_id", "carrier_name": "raw_carrier"}
    )
    cleaned = renamed.withColumns(
        {
            "tracking_number": normalize_whitespace("tracking_number"),
            "carrier_name": _clean_carrier_name(),
            "shipment_status": canonical_label("status", labels.SHIPMENT_STATUSES),
        }
    )
    enriched = lookup(cleaned, headers, "order_id").withColumns(
        {
            **{f"{name}_key": date_key(name) for name in MILESTONE_COLUMNS},
            "days_to_ship": F.datediff("shipped_date", "order_day"),
            "days_to_deliver": F.datediff("actual_delivery_date", "shipped_date"),
            "days_late": F.datediff("actual_delivery_date", "estimated_delivery_date"),
        }
    )
    return apply_rules(enriched, SHIPMENT_RULES)


def extract_carriers(validated_shipments: DataFrame) -> DataFrame:
    """Return the distinct carriers of valid shipments.

    Names are deduplicated ignoring case and accents, keeping the spelling that sorts first.
    """
    raw_names = valid_rows(validated_shipments).select("raw_carrier").distinct()
    cleaned_names = raw_names.withColumn("carrier_name", _clean_carrier_name())
    carriers = cleaned_names.groupBy(
        fold_case_and_accents("carrier_name").alias("folded")
    )
    return apply_rules(carriers.agg(F.expr("min(carrier_name) AS carrier_name")))


def clean_returns(
    returns: DataFrame, lines: DataFrame, headers: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Clean and validate return requests.

    Each refund is checked individually against its order line, even if that line is invalid.
    """
    cleaned = returns.withColumnRenamed("id", "return_id").withColumns(
        {
            "reason": normalize_whitespace("reason"),
            "return_status": canonical_label("status", labels.RETURN_STATUSES),
        }
    )
    order_lines = lines.selectExpr(
        "id AS order_item_id", "order_id", "product_id", "subtotal"
    )
    joined = lookup(lookup(cleaned, order_lines, "order_item_id"), headers, "order_id")
    return apply_rules(
        _with_date_columns(lookup(joined, sellers, "product_id"), "return_date"),
        RETURN_RULES,
    )


def clean_reviews(reviews: DataFrame) -> DataFrame:
    """Validate reviews and drop their comments.

    The reviewer and product are not checked against the order line.
    """
    ratings = reviews.withColumnRenamed("id", "review_id").drop("comment")
    return apply_rules(_with_date_columns(ratings, "created_at"), REVIEW_RULES)


def clean_cart_items(cart_items: DataFrame) -> DataFrame:
    """Validate cart items, deriving their date from when they were last added."""
    return apply_rules(_with_date_columns(cart_items, "added_at"), CART_ITEM_RULES)


def _clean_carrier_name() -> Column:
    return fill_unknown(normalize_name("raw_carrier"))


def _with_date_columns(df: DataFrame, date_col: str) -> DataFrame:
    return df.withColumn("day", F.to_date(date_col)).withColumn(
        "date_key", date_key("day")
    )


def _with_order_poll_time(df: DataFrame) -> DataFrame:
    """Add the order's date and poll time, since lines and coupons are read with their order."""
    return _with_date_columns(df, "order_day").withColumn(
        POLLED_AT, F.col("order_polled_at")
    )
