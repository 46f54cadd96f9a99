"""Queries that apply the shared cleansing and deduplication rules to source tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.cleaning.catalog import (
    CATEGORY_LEVEL_COLUMNS,
    PRODUCT_RULES,
    flatten_categories,
)
from starforge.cleaning.transactions import REVIEW_RULES
from starforge.functions.money import parse_money, was_rounded
from starforge.functions.text import (
    label_at,
    label_key,
    normalize_name,
    normalize_whitespace,
)
from starforge.operators import dedup
from starforge.operators.validation import RULE
from starforge.runtime.frames import union_all
from starforge.sources import labels
from starforge.sources.polled import PolledSource
from starforge.sources.tables import (
    ADDRESSES,
    CART_ITEMS,
    CATEGORIES,
    ORDERS,
    PAYMENTS,
    POLLED_AT,
    PRODUCTS,
    RETURNS,
    REVIEWS,
    SHIPMENTS,
)

_LABELLED_COLUMNS = {
    "order_status": (ORDERS, "status", labels.ORDER_STATUSES),
    "payment_method": (PAYMENTS, "payment_method", labels.PAYMENT_METHODS),
    "payment_status": (PAYMENTS, "status", labels.PAYMENT_STATUSES),
    "shipment_status": (SHIPMENTS, "status", labels.SHIPMENT_STATUSES),
    "return_status": (RETURNS, "status", labels.RETURN_STATUSES),
}

_RECASED_COLUMNS = {
    "city": ADDRESSES,
    "state": ADDRESSES,
    "country": ADDRESSES,
    "carrier_name": SHIPMENTS,
}


def normalize_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Normalize whitespace in product names and descriptions, and flag the rows that changed."""
    products = PolledSource(spark, source_dir).current(PRODUCTS)
    normalized_columns = {
        "new_name": normalize_whitespace("name"),
        "new_description": normalize_whitespace("description"),
    }
    return products.withColumns(normalized_columns).selectExpr(
        "id AS product_id",
        "new_name AS name",
        "new_description AS description",
        "NOT (new_name <=> name AND new_description <=> description) AS changed",
    )


def smart_title_case(spark: SparkSession, source_dir: str) -> DataFrame:
    """Map each raw place and carrier name in the source history to its case-normalized form."""
    source = PolledSource(spark, source_dir)
    raw_values = union_all(
        source.states(table).selectExpr(
            f"'{column}' AS column_name", f"{column} AS raw_value"
        )
        for column, table in _RECASED_COLUMNS.items()
    )
    value_counts = raw_values.groupBy("column_name", "raw_value").agg(
        F.expr("count(*) AS row_count")
    )
    return value_counts.withColumn("recased", normalize_name("raw_value"))


def canonical_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Map each raw status and method in the source history to a canonical label and key, if any."""
    source = PolledSource(spark, source_dir)
    return union_all(
        source.states(table)
        .groupBy(F.expr(f"{column} AS raw_value"))
        .agg(F.expr("count(*) AS row_count"))
        .withColumns(
            {
                "domain_name": F.lit(domain),
                "label_key": label_key("raw_value", valid_labels),
            }
        )
        .withColumn("label", label_at("label_key", valid_labels))
        for domain, (table, column, valid_labels) in _LABELLED_COLUMNS.items()
    ).select("domain_name", "raw_value", "label", "label_key", "row_count")


def money_cast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse each payment amount to cent precision and classify it as exact, rounded or invalid."""
    payments = PolledSource(spark, source_dir).current(PAYMENTS)
    raw_amounts = payments.selectExpr("id AS payment_id", "amount AS text")
    amount = F.col("amount")
    outcome = F.when(amount.isNull(), "invalid").when(
        was_rounded("text", amount), "rounded"
    )
    return raw_amounts.withColumn("amount", parse_money("text")).select(
        "payment_id", amount, outcome.otherwise("exact").alias("outcome")
    )


def dedup_first_seen(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag duplicates across all review rows; the first row per id wins, even if it is invalid."""
    reviews = PolledSource(spark, source_dir).states(REVIEWS)
    validated_df = dedup.first_seen(reviews, REVIEWS.key, POLLED_AT, REVIEW_RULES)
    return _outcomes(validated_df, "review_id", "rating")


def dedup_first_valid(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag duplicates across all product rows; the first row per id with a valid price wins."""
    products = PolledSource(spark, source_dir).states(PRODUCTS)
    validated_df = dedup.first_valid(products, PRODUCTS.key, POLLED_AT, PRODUCT_RULES)
    return _outcomes(validated_df, "product_id", "current_price")


def latest_per_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the most recently added row per cart and product, with a count of superseded rows."""
    cart_items = PolledSource(spark, source_dir).states(CART_ITEMS)
    superseded_count = F.expr("count(*) - 1 AS superseded")
    return dedup.latest_per_key(
        cart_items, CART_ITEMS.key, f"(added_at, {POLLED_AT})", superseded_count
    )


def hierarchy_flatten(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flatten categories to root, depth, path and three levels, tolerating cycles and orphans."""
    tree = flatten_categories(PolledSource(spark, source_dir).current(CATEGORIES))
    return tree.selectExpr(
        "category_id",
        "path_ids[0] AS root_id",
        "size(path) AS depth",
        "path",
        *CATEGORY_LEVEL_COLUMNS,
    )


def _outcomes(
    validated_df: DataFrame, id_alias: str, validated_column: str
) -> DataFrame:
    return validated_df.selectExpr(
        f"id AS {id_alias}",
        "int(occurrence) AS occurrence",
        POLLED_AT,
        validated_column,
        f"coalesce({RULE}, 'kept') AS outcome",
    )
