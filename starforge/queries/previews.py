"""Dry runs of the cleaning steps and key checks, to preview a load without persisting it.

Each cleaning step returns every current record as it would be loaded, identified by natural keys.
`rule_name` holds the validation rule that rejects the record, or null if it is valid.
"""

from pyspark.sql import DataFrame, SparkSession

from starforge.operators.validation import REASON, RULE
from starforge.plans.star import DerivedStar
from starforge.plans.transform import CurrentTransform, clean_columns
from starforge.sources.polled import PolledSource
from starforge.timeline import REPORT_DATE
from starforge.warehouse import schema
from starforge.warehouse.table import Table


def clean_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Preview customers with lowercase emails and blank names defaulted to Unknown."""
    return _preview(spark, source_dir, schema.DIM_CUSTOMER)


def clean_sellers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Preview the sellers of current products, with their contact details."""
    return _preview(spark, source_dir, schema.DIM_SELLER)


def clean_geography(spark: SparkSession, source_dir: str) -> DataFrame:
    """Preview addresses as case-normalized place names and a postal code."""
    return _preview(spark, source_dir, schema.DIM_GEOGRAPHY)


def clean_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Preview products with normalized text and three category levels."""
    return _preview(spark, source_dir, schema.DIM_PRODUCT)


def clean_coupons(spark: SparkSession, source_dir: str) -> DataFrame:
    """Preview coupon definitions with uppercase codes and canonical types."""
    return _preview(spark, source_dir, schema.DIM_COUPON)


def clean_tags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Preview tags with their latest names in lowercase."""
    return _preview(spark, source_dir, schema.DIM_TAG)


def clean_product_tags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Preview the distinct product-tag pairs."""
    return _preview(spark, source_dir, schema.BRIDGE_PRODUCT_TAG)


def clean_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Preview order lines with their order header fields and allocated discount."""
    return _preview(spark, source_dir, schema.FACT_SALES)


def clean_order_coupons(spark: SparkSession, source_dir: str) -> DataFrame:
    """Preview order coupons with the order's date and customer."""
    return _preview(spark, source_dir, schema.FACT_ORDER_COUPON)


def clean_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Preview payment attempts with canonical labels, date keys and exact amounts."""
    return _preview(spark, source_dir, schema.FACT_PAYMENT)


def clean_shipments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Preview shipments with case-normalized carriers, milestone date keys and milestone lags."""
    return _preview(spark, source_dir, schema.FACT_SHIPMENT)


def clean_returns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Preview return requests with the customer, product and seller of their order line."""
    return _preview(spark, source_dir, schema.FACT_RETURN)


def clean_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Preview review ratings with date keys, excluding comments."""
    return _preview(spark, source_dir, schema.FACT_REVIEW)


def clean_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Preview current stock levels, using the report date as the snapshot date."""
    return _preview(spark, source_dir, schema.FACT_INVENTORY_DAILY)


def clean_cart_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Preview the latest record per cart and product."""
    return _preview(spark, source_dir, schema.FACT_CART_ITEM)


def orphan_key_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return otherwise valid order lines with orphan keys, naming the missing dimension rows."""
    order_lines = DerivedStar(PolledSource(spark, source_dir)).screened(
        schema.FACT_SALES
    )
    return order_lines.filter(f"{RULE} = '{schema.ORPHAN_KEY}'").selectExpr(
        "order_item_id",
        "user_id",
        "seller_id",
        "address_id",
        "product_id",
        f"{REASON} AS reason",
    )


def calendar_range_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return otherwise valid shipments with a milestone date outside the date dimension."""
    fact = schema.FACT_SHIPMENT
    shipments = DerivedStar(PolledSource(spark, source_dir)).screened(fact)
    return shipments.filter(f"{RULE} = '{schema.DATE_NOT_IN_DIM}'").select(
        *fact.key, *fact.dates
    )


def _preview(spark: SparkSession, source_dir: str, table: Table) -> DataFrame:
    validated_df = CurrentTransform(PolledSource(spark, source_dir), REPORT_DATE).clean(
        table
    )
    return validated_df.selectExpr(*clean_columns(table), f"{RULE} AS rule_name")
