"""Upserts into a stored table and point-in-time joins of facts to dimension history."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.cleaning.transactions import select_order_headers
from starforge.functions.dates import timestamp_ntz_literal
from starforge.operators.dedup import latest_per_key
from starforge.operators.joins import lookup, lookup_current, lookup_version
from starforge.operators.merge import UNCHANGED
from starforge.plans.load import Loader
from starforge.plans.star import DerivedStar
from starforge.runtime.scratch import materialize
from starforge.sources.polled import PolledSource
from starforge.sources.tables import ORDER_ITEMS, ORDERS, POLLED_AT
from starforge.timeline import PREVIOUS_RUN
from starforge.warehouse.schema import DIM_PRODUCT
from starforge.warehouse.store import Warehouse
from starforge.warehouse.table import Table

STORED_ORDERS = Table("orders", ORDERS.fields, ORDERS.key)


def keyed_upsert(
    spark: SparkSession, source_dir: str, since: datetime = PREVIOUS_RUN
) -> DataFrame:
    """Load orders as of `since`, upsert those polled later, and return each merge action."""
    source = PolledSource(spark, source_dir)
    warehouse = Warehouse.at_or_temporary(spark)
    updates = source.states(ORDERS).filter(
        F.col(POLLED_AT) > timestamp_ntz_literal(since)
    )
    batch = latest_per_key(updates, ORDERS.key, POLLED_AT)
    with warehouse.start() as run:
        run.append(STORED_ORDERS, source.at(since).current(ORDERS))
    with warehouse.start() as run:
        Loader(run).upsert_rows(STORED_ORDERS, batch)
    merge_action_expr = f"""
        CASE WHEN run = {run.run_id} THEN action
             WHEN in_batch THEN '{UNCHANGED}'
             ELSE 'untouched' END AS merge_action
    """
    return (
        warehouse.snapshot()
        .changes(STORED_ORDERS, after_run=0)
        .join(batch.selectExpr("id", "true AS in_batch"), "id", "left")
        .selectExpr(*STORED_ORDERS.columns, merge_action_expr)
        .withColumnRenamed("id", "order_id")
    )


def point_in_time_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join each order line to its product's price and category, both at order date and current."""
    source = PolledSource(spark, source_dir)
    versions = materialize(
        DerivedStar(source).dimension(DIM_PRODUCT).drop("name", "description")
    )
    historical_prices = versions.selectExpr(
        "product_id",
        "effective_from",
        "effective_to",
        "current_price AS price_then",
        "category_level1 AS category_then",
    )
    current_prices = versions.selectExpr(
        "product_id",
        "is_current",
        "current_price AS price_now",
        "category_level1 AS category_now",
    )
    order_lines = lookup(
        source.current(ORDER_ITEMS),
        select_order_headers(source.current(ORDERS)),
        "order_id",
    )
    order_lines = lookup_version(
        order_lines, historical_prices, "product_id", "order_day"
    )
    return lookup_current(order_lines, current_prices, "product_id").selectExpr(
        "id AS order_item_id",
        "product_id",
        "order_day",
        "unit_price",
        "effective_from AS product_from",
        "price_then",
        "category_then",
        "price_now",
        "category_now",
    )
