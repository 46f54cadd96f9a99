"""Queries that load a single fact table with its dimensions and read it back from storage.

Facts are stored with surrogate keys. Results resolve these to natural keys and labels, and identify
a product version by `product_id` and `product_from`. Rejected rows go to the warehouse's reject
log. Rerunning a load on the same `warehouse_dir` writes only changed rows.
"""

from pyspark.sql import DataFrame, SparkSession

from starforge.cleaning.transactions import (
    clean_order_lines,
    select_order_headers,
    select_product_sellers,
)
from starforge.functions.money import money_total
from starforge.operators.validation import valid_rows
from starforge.plans.backfill import backfill
from starforge.plans.load import Loader
from starforge.plans.star import StoredStar
from starforge.plans.transform import HistoryTransform, clean_columns
from starforge.runtime.frames import union_all
from starforge.sources.polled import PolledSource
from starforge.sources.tables import ORDER_ITEMS, ORDERS, PRODUCTS
from starforge.warehouse import schema
from starforge.warehouse.store import Warehouse
from starforge.warehouse.table import Table


def validate_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage valid order lines, quarantine invalid ones, and return each with any failed rule."""
    source = PolledSource(spark, source_dir)
    validated_df = clean_order_lines(
        source.current(ORDER_ITEMS),
        select_order_headers(source.current(ORDERS)),
        select_product_sellers(source.current(PRODUCTS)),
    )
    columns = [
        name
        for name in clean_columns(schema.FACT_SALES)
        if name in validated_df.columns
    ]
    with Warehouse.at_or_temporary(spark).start() as run:
        loader = Loader(run)
        staging_table = loader.stage(schema.FACT_SALES, validated_df, columns)
        loader.write_logs()
    order_lines = union_all([run.read(staging_table), run.turned_away(staging_table)])
    return order_lines.select("order_item_id", "order_id", "product_id", "rule_name")


def discount_allocation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allocate each order's coupon discount across its valid lines, reconciling to the cent."""
    sales = valid_rows(
        HistoryTransform(PolledSource(spark, source_dir)).clean(schema.FACT_SALES)
    )
    discount = money_total("order_discount", "order_discount")
    return sales.select(
        "order_item_id", "order_id", "subtotal", discount, "allocated_discount"
    )


def fact_sales_load(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load each valid order line with its allocated discount and order-date product version."""
    return _load(spark, source_dir, warehouse_dir, schema.FACT_SALES)


def fact_order_coupon_load(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load one row per valid coupon applied to an order."""
    return _load(spark, source_dir, warehouse_dir, schema.FACT_ORDER_COUPON)


def fact_payment_load(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load one row per payment attempt, deduplicating by transaction id to keep the lowest id."""
    return _load(spark, source_dir, warehouse_dir, schema.FACT_PAYMENT)


def fact_shipment_load(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load one row per shipment, with its three milestone dates and the days between them."""
    return _load(spark, source_dir, warehouse_dir, schema.FACT_SHIPMENT)


def fact_return_load(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load one row per return request, with the product version as of the return date."""
    return _load(spark, source_dir, warehouse_dir, schema.FACT_RETURN)


def fact_review_load(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load one rating per order line, deduplicating reviews to keep the lowest id."""
    return _load(spark, source_dir, warehouse_dir, schema.FACT_REVIEW)


def fact_inventory_daily_load(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load each product's end-of-day stock level for every day since it was first polled."""
    return _load(spark, source_dir, warehouse_dir, schema.FACT_INVENTORY_DAILY)


def fact_cart_item_load(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the latest record per cart and product."""
    return _load(spark, source_dir, warehouse_dir, schema.FACT_CART_ITEM)


def _load(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None, fact: Table
) -> DataFrame:
    warehouse = Warehouse.at_or_temporary(spark, warehouse_dir)
    star = StoredStar(backfill(PolledSource(spark, source_dir), warehouse, [fact]))
    columns = clean_columns(fact)
    if schema.PRODUCT in fact.references:
        columns.insert(columns.index("product_id") + 1, "effective_from")
    return star.fact(fact, *columns).withColumnRenamed("effective_from", "product_from")
