"""Entry points that replay polled tables through each streaming job and return its output."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starforge.cleaning.catalog import flatten_categories
from starforge.plans.backfill import backfill
from starforge.plans.star import StoredStar
from starforge.reports.ledger import fact_ledger
from starforge.runtime.frames import union_all
from starforge.sources.polled import PolledSource
from starforge.sources.tables import (
    CART_ITEMS,
    CATEGORIES,
    ORDERS,
    PAYMENTS,
    POLLED_AT,
    PRODUCTS,
    SHIPMENTS,
)
from starforge.streaming import activity, assembly, orders, star
from starforge.streaming.feed import replay
from starforge.warehouse.schema import DIM_PRODUCT, DIMENSIONS, TRANSACTION_FACTS
from starforge.warehouse.store import Warehouse


def streaming_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Backfill dimensions, stream all transactions and return a ledger of the seven fact tables."""
    source = PolledSource(spark, source_dir)
    warehouse = Warehouse.at_or_temporary(spark)
    backfill(source, warehouse, DIMENSIONS)
    job = partial(star.start_facts, warehouse=warehouse, source=source)
    replay(source, star.STREAMED_TABLES, job)
    return fact_ledger(StoredStar(warehouse.snapshot()), TRANSACTION_FACTS)


def stream_order_assembly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream orders and their child records in any order and return each child's load outcome."""
    source = PolledSource(spark, source_dir)
    warehouse = Warehouse.at_or_temporary(spark)
    backfill(source, warehouse, DIMENSIONS)
    job = partial(assembly.start_order_assembly, warehouse=warehouse, source=source)
    replay(source, assembly.ORDER_TABLES, job)
    snapshot = warehouse.snapshot()
    outcomes = snapshot.read(assembly.RECORD_OUTCOMES)
    ledger = fact_ledger(StoredStar(snapshot), assembly.ORDER_FACTS)
    return outcomes.selectExpr("fact_table", "source_id AS record_id", "outcome").join(
        ledger, ["fact_table", "record_id"], "left"
    )


def stream_product_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the product dimension built from an unordered stream of product states."""
    source = PolledSource(spark, source_dir)
    warehouse = Warehouse.at_or_temporary(spark)
    tree = flatten_categories(source.current(CATEGORIES))
    replay(
        source,
        [PRODUCTS],
        partial(star.start_product_versions, warehouse=warehouse, tree=tree),
    )
    return warehouse.read(DIM_PRODUCT)


def stream_shipment_milestones(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each shipment's latest status and when it was first seen in each status."""
    warehouse = Warehouse.at_or_temporary(spark)
    job = partial(activity.start_shipment_milestones, warehouse=warehouse)
    replay(PolledSource(spark, source_dir), [SHIPMENTS], job)
    return warehouse.read(activity.SHIPMENT_MILESTONES)


def stream_cart_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the number of distinct cart additions per product and day."""
    warehouse = Warehouse.at_or_temporary(spark)
    job = partial(activity.start_cart_activity, warehouse=warehouse)
    replay(PolledSource(spark, source_dir), [CART_ITEMS], job)
    return warehouse.read(activity.CART_ACTIVITY)


def stream_order_status_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return order counts and amounts by order day and latest status."""
    warehouse = Warehouse.at_or_temporary(spark)
    job = partial(orders.start_order_status_totals, warehouse=warehouse)
    replay(PolledSource(spark, source_dir), [ORDERS], job)
    return warehouse.read(orders.ORDER_STATUS_TOTALS)


def stream_order_payment_match(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return orders joined to their successful payments made within 72 hours."""
    warehouse = Warehouse.at_or_temporary(spark)
    job = partial(orders.start_order_payment_match, warehouse=warehouse)
    replay(PolledSource(spark, source_dir), [ORDERS, PAYMENTS], job)
    return warehouse.read(orders.ORDER_PAYMENT_MATCHES)


def stream_payment_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all clean and quarantined payment states with their validation outcomes."""
    source = PolledSource(spark, source_dir)
    warehouse = Warehouse.at_or_temporary(spark)
    job = partial(orders.start_payment_quarantine, warehouse=warehouse, source=source)
    replay(source, [PAYMENTS], job)
    payment_dfs = map(
        warehouse.snapshot().read, (orders.CLEAN_PAYMENTS, orders.QUARANTINED_PAYMENTS)
    )
    return union_all(payment_dfs).selectExpr(
        "payment_id",
        POLLED_AT,
        "order_id",
        "amount",
        "coalesce(rule_name, 'clean') AS outcome",
    )
