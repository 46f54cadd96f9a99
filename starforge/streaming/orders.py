"""Streaming jobs for order status totals, order-payment matching and payment validation."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starforge.cleaning.transactions import clean_payments, select_order_headers
from starforge.functions.dates import whole_seconds
from starforge.functions.money import MONEY_TYPE, MONEY_TOTAL_TYPE
from starforge.functions.text import canonical_label
from starforge.operators import merge
from starforge.operators.dedup import latest_per_key
from starforge.operators.validation import REASON, RULE, invalid_rows, valid_rows
from starforge.plans.load import Loader
from starforge.runtime.frames import union_all
from starforge.runtime.parallel import run_parallel
from starforge.runtime.scratch import materialize
from starforge.sources.base import Source
from starforge.sources.labels import (
    OPEN_ORDER_STATUSES,
    ORDER_STATUSES,
    PAYMENT_STATUSES,
)
from starforge.sources.tables import ORDERS, PAYMENTS, POLLED_AT, TIMESTAMP
from starforge.streaming.feed import Feed
from starforge.streaming.sink import start_stream
from starforge.warehouse.store import Warehouse
from starforge.warehouse.table import Table

_GROUP = {"order_day": "date", "order_status": "string"}

LATEST_ORDER_STATES = Table(
    "order_standings",
    {"id": "bigint", **_GROUP, "total_amount": MONEY_TYPE, POLLED_AT: TIMESTAMP},
    key=("id",),
)

ORDER_STATUS_TOTALS = Table(
    "order_status_totals",
    {
        **_GROUP,
        "is_open": "boolean",
        "order_count": "bigint",
        "total_amount": MONEY_TOTAL_TYPE,
    },
    key=tuple(_GROUP),
)

ORDER_PAYMENT_MATCHES = Table(
    "order_payment_matches",
    {
        "order_id": "bigint",
        "payment_id": "bigint",
        "order_date": TIMESTAMP,
        "payment_date": TIMESTAMP,
        "seconds_to_pay": "bigint",
    },
    key=("order_id", "payment_id", "order_date", "payment_date"),
)

CLEAN_PAYMENTS = Table(
    "clean_payments",
    {
        "payment_id": "bigint",
        POLLED_AT: TIMESTAMP,
        "order_id": "bigint",
        "provider_transaction_id": "string",
        "payment_date": TIMESTAMP,
        "payment_method": "string",
        "payment_status": "string",
        "amount": MONEY_TYPE,
    },
    key=("payment_id", POLLED_AT),
)

QUARANTINED_PAYMENTS = Table(
    "quarantined_payments",
    {**CLEAN_PAYMENTS.columns, "rule_name": "string", "reason": "string"},
    key=CLEAN_PAYMENTS.key,
)


def start_order_status_totals(feed: Feed, warehouse: Warehouse) -> StreamingQuery:
    """Maintain order counts and amounts by order day and status, using each order's latest state."""
    normalized = feed.states(ORDERS).withColumns(
        {
            "order_day": F.to_date("order_date"),
            "order_status": canonical_label("status", ORDER_STATUSES),
        }
    )
    order_states = normalized.dropna(subset=list(_GROUP)).select(
        *LATEST_ORDER_STATES.columns
    )
    return start_stream(
        feed, warehouse, ORDER_STATUS_TOTALS.name, order_states, _update_status_totals
    )


def _update_status_totals(loader: Loader, arrived: DataFrame) -> None:
    """Subtract each affected order's previous state from the totals and add its latest state."""
    run = loader.run
    key = list(LATEST_ORDER_STATES.key)
    affected_keys = arrived.select(*key).distinct()
    previous = loader.stored_like(LATEST_ORDER_STATES, affected_keys)
    latest = materialize(latest_per_key(arrived.unionByName(previous), key, POLLED_AT))
    old_totals = run.read(ORDER_STATUS_TOTALS)
    totals_and_deltas = [
        old_totals,
        latest.selectExpr(*_GROUP, "1L AS order_count", "total_amount"),
        previous.selectExpr(
            *_GROUP, "-1L AS order_count", "-total_amount AS total_amount"
        ),
    ]
    measures = ["order_count", "total_amount"]
    totals = (
        union_all(totals_and_deltas)
        .groupBy(*_GROUP)
        .agg(*(F.expr(f"sum({name}) AS {name}") for name in measures))
        .filter("order_count > 0")
        .withColumn("is_open", F.col("order_status").isin(*OPEN_ORDER_STATUSES))
    )
    changes = merge.synchronize(totals, old_totals, list(_GROUP), measures)
    run_parallel(
        run.spark,
        lambda: run.write(ORDER_STATUS_TOTALS, changes),
        lambda: run.write(
            LATEST_ORDER_STATES, merge.upsert_newer(latest, previous, key, POLLED_AT)
        ),
    )


def start_order_payment_match(
    feed: Feed, warehouse: Warehouse, within: timedelta = timedelta(hours=72)
) -> StreamingQuery:
    """Join orders to successful payments made at most `within` later, in any arrival order.

    The join key includes a time bucket of that length: a payment can only match an order in the
    same or the previous bucket. This reduces skew from hot orders and keeps state lookups small.
    """
    interval = f"INTERVAL {int(within.total_seconds())} SECONDS"

    def build_bucket_expr(timestamp_col: str) -> str:
        return f"({timestamp_col} - TIMESTAMP_NTZ '0001-01-01 00:00:00') div {interval}"

    order_bucket = build_bucket_expr("order_date")
    orders = (
        feed.states(ORDERS)
        .selectExpr("id AS order_id", "order_date")
        .dropna()
        .distinct()
        .selectExpr(
            "*", f"explode(array({order_bucket}, {order_bucket} + 1)) AS period"
        )
    )
    payments = (
        feed.states(PAYMENTS)
        .filter(canonical_label("status", PAYMENT_STATUSES) == "Success")
        .selectExpr("order_id", "id AS payment_id", "payment_date")
        .dropna()
        .distinct()
        .selectExpr("*", f"{build_bucket_expr('payment_date')} AS period")
    )
    matches = (
        orders.join(payments, ["order_id", "period"])
        .filter(
            f"payment_date >= order_date AND payment_date <= order_date + {interval}"
        )
        .withColumn("seconds_to_pay", whole_seconds("order_date", "payment_date"))
    )

    def append_matches(loader: Loader, new_matches: DataFrame) -> None:
        loader.run.append(ORDER_PAYMENT_MATCHES, new_matches)

    return start_stream(
        feed, warehouse, ORDER_PAYMENT_MATCHES.name, matches, append_matches
    )


def start_payment_quarantine(
    feed: Feed, warehouse: Warehouse, source: Source
) -> StreamingQuery:
    """Deduplicate payment states and validate them against the orders in `source`.

    Valid rows are appended to the clean table and invalid rows to the quarantine table.
    """

    def route_payments(loader: Loader, payments: DataFrame) -> None:
        run = loader.run
        headers = select_order_headers(
            source.fetch(ORDERS, payments.select("order_id"))
        )
        validated = materialize(clean_payments(payments, headers))
        rejects = invalid_rows(validated).withColumnsRenamed(
            {RULE: "rule_name", REASON: "reason"}
        )
        run_parallel(
            run.spark,
            lambda: run.append(CLEAN_PAYMENTS, valid_rows(validated)),
            lambda: run.append(QUARANTINED_PAYMENTS, rejects),
        )

    deduplicated = feed.states(PAYMENTS).dropDuplicates([*PAYMENTS.key, POLLED_AT])
    return start_stream(
        feed, warehouse, "payment_quarantine", deduplicated, route_payments
    )
