"""Stateful streaming aggregations of shipments and carts, upserted into warehouse tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starforge.cleaning.transactions import clean_cart_items
from starforge.functions.text import canonical_label
from starforge.operators.validation import valid_rows
from starforge.plans.load import Loader
from starforge.sources.labels import SHIPMENT_STATUSES
from starforge.sources.tables import CART_ITEMS, POLLED_AT, SHIPMENTS, TIMESTAMP
from starforge.streaming.feed import Feed
from starforge.streaming.sink import start_stream
from starforge.warehouse.store import Warehouse
from starforge.warehouse.table import Table

_FIRST_SEEN = {label: f"{label.lower()}_at" for label in SHIPMENT_STATUSES}

SHIPMENT_MILESTONES = Table(
    "shipment_milestones",
    {
        "shipment_id": "bigint",
        "shipment_status": "string",
        **dict.fromkeys(_FIRST_SEEN.values(), TIMESTAMP),
    },
    key=("shipment_id",),
)

CART_ACTIVITY = Table(
    "cart_activity",
    {
        "product_id": "bigint",
        "added_day": "date",
        "additions": "bigint",
        "last_added_at": TIMESTAMP,
    },
    key=("product_id", "added_day"),
)


def start_shipment_milestones(feed: Feed, warehouse: Warehouse) -> StreamingQuery:
    """Track each shipment's latest status and when it was first seen in each status."""
    first_seen_aggs = [
        F.expr(f"min(IF(label = '{label}', {POLLED_AT}, NULL)) AS {column}")
        for label, column in _FIRST_SEEN.items()
    ]
    milestones = (
        feed.states(SHIPMENTS)
        .withColumn("label", canonical_label("status", SHIPMENT_STATUSES))
        .filter("label IS NOT NULL")
        .groupBy(F.expr("id AS shipment_id"))
        .agg(F.expr(f"max_by(label, {POLLED_AT}) AS shipment_status"), *first_seen_aggs)
    )
    return _start_upsert_stream(feed, warehouse, SHIPMENT_MILESTONES, milestones)


def start_cart_activity(feed: Feed, warehouse: Warehouse) -> StreamingQuery:
    """Count valid cart additions per product and day, deduplicating redelivered rows."""
    valid_items = valid_rows(clean_cart_items(feed.states(CART_ITEMS)))
    additions = valid_items.select(*CART_ITEMS.key, "added_at").distinct()
    activity = additions.groupBy(
        "product_id", F.expr("date(added_at) AS added_day")
    ).agg(F.expr("count(*) AS additions"), F.expr("max(added_at) AS last_added_at"))
    return _start_upsert_stream(feed, warehouse, CART_ACTIVITY, activity)


def _start_upsert_stream(
    feed: Feed, warehouse: Warehouse, table: Table, agg_df: DataFrame
) -> StreamingQuery:
    def upsert_batch(loader: Loader, batch_df: DataFrame) -> None:
        loader.upsert_rows(table, batch_df)

    return start_stream(
        feed, warehouse, table.name, agg_df, upsert_batch, output_mode="update"
    )
