"""Queries that load a single dimension or bridge table and read it back from storage.

Rejected rows go to the warehouse's reject log. Rerunning a load on the same `warehouse_dir`
preserves all surrogate keys and writes only changed rows.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from starforge.operators.merge import INSERTED, UNCHANGED, UPDATED
from starforge.plans.backfill import backfill
from starforge.plans.load import Loader
from starforge.plans.star import StoredStar
from starforge.plans.transform import CurrentTransform
from starforge.sources.polled import PolledSource
from starforge.timeline import PREVIOUS_RUN, THREE_RUNS, Tick
from starforge.warehouse import schema
from starforge.warehouse.store import Warehouse
from starforge.warehouse.table import Table


def dim_customer_load(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the customer dimension from users whose current email contains an @."""
    return _load(spark, source_dir, warehouse_dir, schema.DIM_CUSTOMER)


def dim_seller_load(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the seller dimension from users who have ever listed a product."""
    return _load(spark, source_dir, warehouse_dir, schema.DIM_SELLER)


def dim_geography_load(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the geography dimension: one row per address, with standardized names and no street."""
    return _load(spark, source_dir, warehouse_dir, schema.DIM_GEOGRAPHY)


def dim_coupon_load(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load coupons whose latest definition has a known type, a value and a valid date range."""
    return _load(spark, source_dir, warehouse_dir, schema.DIM_COUPON)


def dim_tag_load(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the tags on current products, using each tag's latest name in lowercase."""
    return _load(spark, source_dir, warehouse_dir, schema.DIM_TAG)


def dim_carrier_load(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load carriers from valid shipments, deduplicated by name ignoring case and accents."""
    return _load(spark, source_dir, warehouse_dir, schema.DIM_CARRIER)


def dim_product_load(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load SCD Type 2 products, dated by when each text, category or price change was polled."""
    return _load(spark, source_dir, warehouse_dir, schema.DIM_PRODUCT)


def dim_product_merge(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    ticks: Sequence[Tick] = THREE_RUNS,
) -> DataFrame:
    """Merge successive catalog snapshots into the SCD Type 2 product dimension.

    Each snapshot uses its own category tree. Replaying the last tick is idempotent. A change dated
    before a stored version raises an error.
    """
    warehouse = Warehouse.at_or_temporary(spark, warehouse_dir)
    for as_of, run_date in ticks:
        transform = CurrentTransform(PolledSource(spark, source_dir, as_of), run_date)
        with warehouse.start() as run:
            loader = Loader(run)
            loader.merge_versions(transform.clean(schema.DIM_PRODUCT), run_date)
            loader.write_logs()
    return warehouse.read(schema.DIM_PRODUCT)


def dim_customer_upsert(
    spark: SparkSession, source_dir: str, first_load_at: datetime = PREVIOUS_RUN
) -> DataFrame:
    """Load customers as of `first_load_at`, upsert current rows, and return each merge action.

    A customer whose current row is rejected retains the previous values and is marked `kept`.
    """
    table = schema.DIM_CUSTOMER
    source = PolledSource(spark, source_dir)
    warehouse = Warehouse.at_or_temporary(spark)
    initial_snapshot = backfill(source.at(first_load_at), warehouse, [table])
    merged_snapshot = backfill(source, warehouse, [table])
    initial_keys = initial_snapshot.read(table).selectExpr(
        "user_id", "customer_key AS first_key"
    )
    rejected_rows = (
        merged_snapshot.read(schema.REJECTED_ROWS)
        .filter(f"run_id = {merged_snapshot.run_id}")
        .selectExpr("bigint(source_id) AS user_id", "rule_name")
    )
    merge_action_expr = f"""
        CASE WHEN first_key IS NULL THEN '{INSERTED}'
             WHEN rule_name IS NOT NULL THEN 'kept'
             WHEN action = '{UPDATED}' THEN action
             ELSE '{UNCHANGED}' END AS merge_action
    """
    attribute_columns = ("email", "full_name", "registered_at")
    return (
        merged_snapshot.changes(table, after_run=0)
        .join(initial_keys, "user_id", "left")
        .join(rejected_rows, "user_id", "left")
        .selectExpr(
            "user_id",
            "first_key",
            "customer_key",
            *attribute_columns,
            merge_action_expr,
        )
    )


def bridge_product_tag_load(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the bridge linking each product version to every tag it had while it was current."""
    bridge = schema.BRIDGE_PRODUCT_TAG
    warehouse = Warehouse.at_or_temporary(spark, warehouse_dir)
    star = StoredStar(backfill(PolledSource(spark, source_dir), warehouse, [bridge]))
    product_tags = star.fact(bridge, "product_id", "effective_from", "tag_id")
    return product_tags.withColumnRenamed("effective_from", "product_from")


def _load(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None, table: Table
) -> DataFrame:
    warehouse = Warehouse.at_or_temporary(spark, warehouse_dir)
    return backfill(PolledSource(spark, source_dir), warehouse, [table]).read(table)
