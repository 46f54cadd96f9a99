"""Build the order fact tables from streams in which a record may arrive before or after its parent.

The warehouse stores the latest received state of every record. Each micro-batch reprocesses every
record whose validation outcome or values it can affect, so the resulting facts match a full load
of all data received so far.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starforge.cleaning import transactions
from starforge.functions.text import normalize_whitespace
from starforge.operators import merge
from starforge.operators.dedup import latest_per_key, reject_unique_conflicts
from starforge.operators.joins import lookup
from starforge.operators.ranges import covering_ranges, in_ranges, land_keys
from starforge.operators.validation import VALIDATION_COLUMNS
from starforge.plans.load import Loader, build_record_outcomes
from starforge.runtime.frames import union_all
from starforge.runtime.parallel import map_parallel, run_parallel
from starforge.runtime.scratch import materialize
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
    SourceTable,
)
from starforge.streaming.feed import Feed, select_table_rows
from starforge.streaming.sink import start_stream
from starforge.warehouse import schema
from starforge.warehouse.store import Warehouse
from starforge.warehouse.table import Table

ORDER_TABLES = (ORDERS, ORDER_ITEMS, ORDER_COUPONS, PAYMENTS, SHIPMENTS, RETURNS)
ORDER_FACTS = (
    schema.FACT_SALES,
    schema.FACT_ORDER_COUPON,
    schema.FACT_PAYMENT,
    schema.FACT_SHIPMENT,
    schema.FACT_RETURN,
)
# These records do not depend on a parent record, so they are loaded on arrival.
_STANDALONE_FACTS = {
    REVIEWS: (schema.FACT_REVIEW, transactions.clean_reviews),
    CART_ITEMS: (schema.FACT_CART_ITEM, transactions.clean_cart_items),
}

RECEIVED_TABLES = {
    table: Table(
        f"received_{table.name}",
        {
            name: dtype
            for name, dtype in table.columns.items()
            if name not in table.unused
        },
        table.key,
    )
    for table in ORDER_TABLES
}
# Tracks whether each received record was loaded into its fact table, or which rule quarantined it.
RECORD_OUTCOMES = Table(
    "record_outcomes", schema.OUTCOME_COLUMNS, ("source_table", "source_id")
)


def start_order_assembly(
    feed: Feed, warehouse: Warehouse, source: Source, also: Sequence[SourceTable] = ()
) -> StreamingQuery:
    """Maintain five fact tables from six streams, plus reviews or cart items if listed in `also`.

    Products are read from `source`. Dimensions must already be loaded; only carriers are added. A
    record is loaded once its parent arrives, a late line or coupon reallocates its order's
    discount, and a record that becomes invalid is moved from its fact table to quarantine.
    """
    arrivals = feed.all_states([*ORDER_TABLES, *also])
    return start_stream(
        feed, warehouse, "order_assembly", arrivals, partial(_load, source, also)
    )


def _load(
    source: Source, also: Sequence[SourceTable], loader: Loader, arrivals: DataFrame
) -> None:
    def load_standalone_fact(table: SourceTable) -> None:
        fact, clean_fn = _STANDALONE_FACTS[table]
        loader.upsert_latest(fact, clean_fn(select_table_rows(arrivals, table)))

    run_parallel(
        source.spark,
        lambda: _Assembly(source, loader, arrivals).restate(),
        *(partial(load_standalone_fact, table) for table in also),
    )
    loader.write_logs()


class _Assembly:
    """Processes one micro-batch. The constructor upserts states newer than those already stored."""

    def __init__(self, source: Source, loader: Loader, arrivals: DataFrame):
        self._source = source
        self._loader = loader
        self._run = loader.run
        self._changed = map_parallel(
            source.spark, ORDER_TABLES, partial(self._receive, arrivals)
        )

    def restate(self) -> None:
        """Revalidate the affected records and upsert or delete their fact rows."""
        spark = self._source.spark
        loader = self._loader
        changed = self._changed
        changed_order_ids = changed[ORDERS].select("id")
        child_changes = [
            changed[ORDER_ITEMS],
            self._replaced(ORDER_ITEMS),
            changed[ORDER_COUPONS],
        ]
        affected_order_ids = changed_order_ids.union(
            union_all(df.select("order_id") for df in child_changes)
        )
        lines, coupons, payments, raw_shipments = run_parallel(
            spark,
            lambda: materialize(
                self._with(ORDER_ITEMS, "order_id", affected_order_ids)
            ),
            lambda: materialize(
                self._with(ORDER_COUPONS, "order_id", affected_order_ids)
            ),
            lambda: self._with_rivals(
                self._affected(PAYMENTS, "order_id", changed_order_ids)
            ),
            lambda: self._affected(SHIPMENTS, "order_id", changed_order_ids),
        )
        returns = self._affected(RETURNS, "order_item_id", lines.select("id"))
        returned_lines = materialize(
            self._with(ORDER_ITEMS, "id", returns.select("order_item_id"))
        )
        headers, sellers = run_parallel(
            spark,
            partial(
                self._headers, lines, coupons, payments, raw_shipments, returned_lines
            ),
            partial(self._sellers, lines, returned_lines),
        )
        shipments = transactions.clean_shipments(raw_shipments, headers)
        sales, _ = run_parallel(
            spark,
            lambda: transactions.clean_sales(
                lines, transactions.with_discounts(headers, coupons), sellers
            ),
            lambda: loader.add_carriers(transactions.extract_carriers(shipments)),
        )
        validated = {
            schema.FACT_SALES: sales,
            schema.FACT_ORDER_COUPON: transactions.clean_order_coupons(
                coupons, headers
            ),
            schema.FACT_PAYMENT: transactions.clean_payments(payments, headers),
            schema.FACT_SHIPMENT: shipments,
            schema.FACT_RETURN: transactions.clean_returns(
                returns, returned_lines, headers, sellers
            ),
        }
        outcomes = map_parallel(
            spark, validated, lambda fact: self._settle(fact, validated[fact])
        )
        Loader(self._run).upsert_rows(RECORD_OUTCOMES, union_all(outcomes.values()))

    def _receive(self, arrivals: DataFrame, table: SourceTable) -> DataFrame:
        latest = latest_per_key(
            select_table_rows(arrivals, table), table.key, POLLED_AT
        )
        existing = self._loader.stored_like(
            RECEIVED_TABLES[table], select_table_rows(arrivals, table)
        )
        self._run.write(
            RECEIVED_TABLES[table],
            merge.upsert_newer(latest, existing, table.key, POLLED_AT),
        )
        return self._run.changes(
            RECEIVED_TABLES[table], self._run.published.run_id
        ).drop("run", "action")

    def _replaced(self, table: SourceTable) -> DataFrame:
        """Return the previous states of the records updated by this micro-batch."""
        previous_states = self._run.published.read(RECEIVED_TABLES[table])
        return previous_states.join(self._changed[table], list(table.key), "left_semi")

    def _with(self, table: SourceTable, column: str, ids: DataFrame) -> DataFrame:
        """Return the received records whose `column` value is in `ids`."""
        keys = land_keys(ids)
        candidates = self._run.read(RECEIVED_TABLES[table]).filter(
            in_ranges(column, covering_ranges(keys))
        )
        return candidates.join(keys.rows.toDF(column), column, "left_semi")

    def _affected(
        self, table: SourceTable, foreign_key: str, parents: DataFrame
    ) -> DataFrame:
        """Return the records that changed or that reference one of the ids in `parents`."""
        affected = self._changed[table].unionByName(
            self._with(table, foreign_key, parents)
        )
        return materialize(affected.dropDuplicates(list(table.key)))

    def _with_rivals(self, payments: DataFrame) -> DataFrame:
        """Add other payments that share a current or previous transaction id of `payments`."""
        txn_id = normalize_whitespace("provider_transaction_id")
        txn_ids = payments.unionByName(self._replaced(PAYMENTS)).select(
            txn_id.alias("_claim")
        )
        all_payments = self._run.read(RECEIVED_TABLES[PAYMENTS]).select(
            "id", txn_id.alias("_claim")
        )
        matches = lookup(
            all_payments,
            txn_ids.filter("_claim != ''").distinct(),
            "_claim",
            "left_semi",
        )
        additional_ids = matches.select("id").join(payments, "id", "left_anti")
        return payments.unionByName(
            materialize(self._with(PAYMENTS, "id", additional_ids))
        )

    def _headers(self, *child_dfs: DataFrame) -> DataFrame:
        orders = self._with(
            ORDERS, "id", union_all(df.select("order_id") for df in child_dfs)
        )
        return materialize(
            self._loader.with_parent_keys(transactions.select_order_headers(orders))
        )

    def _sellers(self, *line_dfs: DataFrame) -> DataFrame:
        product_ids = union_all(df.select("product_id") for df in line_dfs)
        return materialize(
            transactions.select_product_sellers(
                self._source.fetch(PRODUCTS, product_ids)
            )
        )

    def _settle(self, fact: Table, validated: DataFrame) -> DataFrame:
        resolved = self._loader.resolve(fact, validated)
        if fact.unique:
            # All conflicting rows are included, so the lowest id is kept regardless of load order.
            resolved = reject_unique_conflicts(
                resolved, resolved.limit(0), fact.key[0], fact.unique
            )
        natural_keys = [ref.natural for ref in fact.references if ref.key in fact.key]
        resolved = materialize(
            resolved.select(*fact.columns, *natural_keys, *VALIDATION_COLUMNS)
        )
        self._loader.restate_rows(fact, resolved)
        return build_record_outcomes(fact, resolved)
