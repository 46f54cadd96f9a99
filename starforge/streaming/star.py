"""Streaming jobs that maintain the star schema's product dimension and fact tables."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starforge.cleaning import catalog, transactions
from starforge.functions.dates import date_key
from starforge.operators.dedup import latest_per_key
from starforge.operators.ranges import covering_ranges, in_ranges, land_keys
from starforge.operators.validation import (
    RULE,
    VALIDATION_COLUMNS,
    Rule,
    valid_rows,
    build_reject_log,
    apply_rules,
)
from starforge.plans.extract import read_child_rows
from starforge.plans.load import Loader
from starforge.runtime.frames import union_all
from starforge.runtime.parallel import run_parallel
from starforge.runtime.scratch import Landed, land, materialize
from starforge.sources.base import Source
from starforge.sources.tables import (
    CART_ITEMS,
    ORDER_COUPONS,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    POLLED_AT,
    PRODUCTS,
    RETURNS,
    REVIEWS,
    SHIPMENTS,
    TIMESTAMP,
    SourceTable,
)
from starforge.streaming.feed import Feed, select_table_rows
from starforge.streaming.sink import start_stream
from starforge.warehouse import schema
from starforge.warehouse.keys import key_rules
from starforge.warehouse.store import Warehouse
from starforge.warehouse.table import Table

STREAMED_TABLES = (ORDERS, PAYMENTS, SHIPMENTS, RETURNS, REVIEWS, CART_ITEMS)

PRODUCT_STATES = Table(
    "product_states",
    {"product_id": "bigint", **schema.TRACKED_PRODUCT_COLUMNS, POLLED_AT: TIMESTAMP},
)

# Order-level validation rules that must pass before an order's lines or coupons can be loaded.
_ORDER_RULES_FOR_LINES = [
    transactions.ORDER_STATUS_AND_DATE_RULE,
    *key_rules([schema.CUSTOMER, schema.GEOGRAPHY], schema.FACT_SALES.dates),
]
_ORDER_RULES_FOR_COUPONS = [
    Rule("orphan_or_amount", "order_day IS NULL", "the order has no date"),
    *key_rules([schema.CUSTOMER], schema.FACT_ORDER_COUPON.dates),
]


def start_product_versions(
    feed: Feed, warehouse: Warehouse, tree: DataFrame
) -> StreamingQuery:
    """Maintain the SCD Type 2 product dimension using a static, flattened category tree.

    Valid states are appended to a history table, from which each micro-batch rebuilds the versions
    of the affected products. A late-arriving state can therefore insert, update or delete past
    versions, and existing facts are repointed to match. Versions with no supporting state in the
    feed are also deleted, so the feed must contain the full history.
    """

    def rebuild_product_versions(loader: Loader, arrived: DataFrame) -> None:
        run = loader.run
        validated = catalog.clean_products(arrived, tree)
        product_ids = land_keys(arrived.select("id"))
        candidates = run.read(PRODUCT_STATES).filter(
            in_ranges("product_id", covering_ranges(product_ids))
        )
        history = candidates.join(
            product_ids.rows.toDF("product_id"), "product_id", "left_semi"
        )
        run_parallel(
            run.spark,
            lambda: run.append(
                PRODUCT_STATES, valid_rows(validated).sort("product_id")
            ),
            lambda: loader.rebuild_versions(union_all([validated, history])),
        )
        loader.repoint_facts()
        loader.write_logs()

    states = feed.states(PRODUCTS).drop("tags")
    return start_stream(
        feed, warehouse, "product_versions", states, rebuild_product_versions
    )


def start_facts(feed: Feed, warehouse: Warehouse, source: Source) -> StreamingQuery:
    """Upsert into seven fact tables from six streams, using the warehouse's existing dimensions.

    Each fact row reflects the latest valid state of its record. Each micro-batch looks up the
    lines, coupons and parent records it needs in `source` by key, so they must already exist there.
    Use `assembly.start_order_assembly` if they may arrive late.

    Duplicate transaction ids and multiple reviews of one line are not rejected, since the row kept
    would depend on arrival order. The constraint audit reports them.
    """
    arrivals = feed.all_states(STREAMED_TABLES)
    return start_stream(
        feed, warehouse, "facts", arrivals, partial(_load_micro_batch, source)
    )


def _load_micro_batch(source: Source, loader: Loader, arrivals: DataFrame) -> None:
    rows_by_table = {
        table: select_table_rows(arrivals, table) for table in STREAMED_TABLES
    }
    reviews = transactions.clean_reviews(rows_by_table[REVIEWS])
    cart_items = transactions.clean_cart_items(rows_by_table[CART_ITEMS])
    rejected_orders, *_ = run_parallel(
        source.spark,
        partial(_load_orders, source, loader, rows_by_table[ORDERS]),
        partial(_load_order_children, source, loader, rows_by_table),
        partial(loader.upsert_latest, schema.FACT_REVIEW, reviews),
        partial(loader.upsert_latest, schema.FACT_CART_ITEM, cart_items),
    )
    loader.write_logs([rejected_orders])


def _load_orders(source: Source, loader: Loader, orders: DataFrame) -> DataFrame:
    """Load the lines and coupons of incoming orders and return the rejected order states.

    Line-level rules do not depend on which order state a line is joined to, so each order's latest
    valid state is selected first instead of joining every state to every line. If an order has no
    valid state, its child records are rejected based on its latest state.
    """
    order_ids = land_keys(orders.select("id"))
    headers = loader.with_parent_keys(transactions.select_order_headers(orders))
    states, (lines, sellers), coupons = run_parallel(
        source.spark,
        lambda: materialize(headers.withColumn("date_key", date_key("order_day"))),
        partial(_read_lines_for_orders, source, loader, order_ids),
        lambda: materialize(
            read_child_rows(source, ORDER_COUPONS, "order_id", order_ids)
        ),
    )

    def deduplicate_orders(rules: Sequence[Rule]) -> DataFrame:
        sort_key = f"({RULE} IS NULL, order_polled_at)"
        return latest_per_key(apply_rules(states, rules), ["order_id"], sort_key).drop(
            *VALIDATION_COLUMNS
        )

    def load_lines() -> None:
        discounted_orders = transactions.with_discounts(
            deduplicate_orders(_ORDER_RULES_FOR_LINES), coupons
        )
        sales = transactions.clean_sales(lines, discounted_orders, sellers)
        # A line with no matching header has been reassigned to an order outside this micro-batch.
        loader.upsert_newer(
            schema.FACT_SALES, sales.filter("order_polled_at IS NOT NULL")
        )

    def load_coupons() -> None:
        redemptions = transactions.clean_order_coupons(
            coupons, deduplicate_orders(_ORDER_RULES_FOR_COUPONS)
        )
        loader.upsert_latest(schema.FACT_ORDER_COUPON, redemptions)

    run_parallel(source.spark, load_lines, load_coupons)
    return build_reject_log(
        apply_rules(states, _ORDER_RULES_FOR_LINES), ORDERS.name, "order_id"
    )


def _read_lines_for_orders(
    source: Source, loader: Loader, orders: Landed
) -> list[DataFrame]:
    """Return the latest states of all lines that ever belonged to `orders`, and their sellers.

    Only ids are materialized. The later join to the headers determines which lines still belong to
    these orders.
    """
    states = source.states_with(ORDER_ITEMS, "order_id", orders)
    staged_ids = land(
        states.selectExpr("id AS key", "product_id").dropna(subset="key"),
        lowest=F.min("key"),
        highest=F.max("key"),
    )
    line_ids = replace(staged_ids, rows=staged_ids.rows.select("key"))
    return run_parallel(
        source.spark,
        lambda: latest_per_key(
            source.states_with(ORDER_ITEMS, "id", line_ids), ["id"], POLLED_AT
        ),
        partial(_sellers, source, loader, staged_ids.rows),
    )


def _load_order_children(
    source: Source, loader: Loader, arrived: Mapping[SourceTable, DataFrame]
) -> None:
    """Load payments, shipments and returns using the current state of their orders."""
    payments = arrived[PAYMENTS]
    shipments = arrived[SHIPMENTS]
    returns = arrived[RETURNS]
    returned_lines = source.fetch(ORDER_ITEMS, returns.select("order_item_id"))
    lines = materialize(
        returned_lines.select("id", "order_id", "product_id", "subtotal")
    )
    order_ids = union_all(df.select("order_id") for df in (payments, shipments, lines))
    orders = materialize(
        transactions.select_order_headers(source.fetch(ORDERS, order_ids))
    )
    headers = materialize(loader.with_parent_keys(orders))

    def load_payments() -> None:
        loader.upsert_latest(
            schema.FACT_PAYMENT, transactions.clean_payments(payments, headers)
        )

    def load_shipments() -> None:
        validated_shipments = transactions.clean_shipments(shipments, headers)
        loader.add_carriers(transactions.extract_carriers(validated_shipments))
        loader.upsert_latest(schema.FACT_SHIPMENT, validated_shipments)

    def load_returns() -> None:
        sellers = _sellers(source, loader, lines)
        validated_returns = transactions.clean_returns(returns, lines, headers, sellers)
        loader.upsert_latest(schema.FACT_RETURN, validated_returns)

    run_parallel(source.spark, load_payments, load_shipments, load_returns)


def _sellers(source: Source, loader: Loader, lines: DataFrame) -> DataFrame:
    products = source.fetch(PRODUCTS, lines.select("product_id"))
    return materialize(
        loader.with_parent_keys(transactions.select_product_sellers(products))
    )
