"""Incremental extraction state (watermarks, cursors and digests) and source backlog metrics."""

from collections.abc import Callable, Mapping, MutableMapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions.digests import row_fingerprint, table_digest
from starforge.functions.text import canonical_label
from starforge.operators.capture import advance, summarize_backlog
from starforge.operators.dedup import latest_per_key
from starforge.runtime.frames import literal_rows, union_all
from starforge.sources import labels
from starforge.sources.base import Source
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
    USERS,
    SourceTable,
)
from starforge.warehouse import schema
from starforge.warehouse.store import Snapshot
from starforge.warehouse.table import Table

TRANSACTION_TABLES = (ORDERS, PAYMENTS, SHIPMENTS, RETURNS, REVIEWS)
ID_TABLES = (USERS, ADDRESSES, *TRANSACTION_TABLES)

CART_TIME_KEY = f"ts:{CART_ITEMS.name}"
_STOCK_DATE_KEY = "stock_date"


def watermark_key(table: SourceTable) -> str:
    """Return the state key for a table's ID watermark."""
    return f"wm:{table.name}"


class Positions:
    """Watermarks and digests, stored in the run state so they are committed with the run's data."""

    def __init__(self, state: MutableMapping[str, str]):
        self.state = state

    def watermark(self, table: SourceTable) -> int | None:
        """Return the highest ID read so far."""
        value = self.state.get(watermark_key(table))
        return None if value is None else int(value)

    def advance_watermark(self, table: SourceTable, max_id: int | None) -> None:
        """Advance a table's watermark to `max_id`."""
        self._set(watermark_key(table), advance(self.watermark(table), max_id))

    def cart_time(self) -> datetime | None:
        """Return the cart watermark: the latest `added_at` read so far."""
        value = self.state.get(CART_TIME_KEY)
        return None if value is None else datetime.fromisoformat(value)

    def advance_cart_time(self, max_added_at: datetime | None) -> None:
        """Advance the cart watermark to `max_added_at`."""
        self._set(CART_TIME_KEY, advance(self.cart_time(), max_added_at))

    def cursor(self, table: SourceTable) -> str | None:
        """Return the source cursor saved when the table was last read."""
        return self.state.get(f"cursor:{table.name}") or None

    def move_cursor(self, table: SourceTable, cursor: str | None) -> None:
        """Store the table's source cursor. None means the position is unknown."""
        self.state[f"cursor:{table.name}"] = cursor or ""

    def swap_digest(self, name: str, digest: str) -> bool:
        """Store a digest and return whether it changed."""
        return self._swap(f"digest:{name}", digest)

    def swap_edition(self, table: SourceTable, edition: str | None) -> bool:
        """Store a table's edition and tell whether the table may have changed since the last."""
        return self._swap(f"edition:{table.name}", edition or "") or edition is None

    def swap_stock_date(self, run_date: date) -> bool:
        """Store the inventory snapshot date and return whether it changed."""
        return self._swap(_STOCK_DATE_KEY, run_date.isoformat())

    def is_first_run(self) -> bool:
        """Return True if no extraction has run yet. Every extraction stores a category digest."""
        return f"digest:{CATEGORIES.name}" not in self.state

    def advance_past(self, source: Source, tables: Sequence[SourceTable]) -> None:
        """Update the watermarks and digests for `tables` as if `source` had been read in full."""
        position_dfs = [_select_ids(source, table) for table in tables]
        max_values = (
            union_all(position_dfs)
            .agg(*(F.max(table.name) for table in tables))
            .first()
        )
        for table, position in zip(tables, max_values):
            if table is CART_ITEMS:
                self.advance_cart_time(position)
            elif table is CATEGORIES:
                self.swap_digest(table.name, position)
            else:
                self.advance_watermark(table, position)

    def _set(self, key: str, value: object) -> None:
        if value is not None:
            self.state[key] = str(value)

    def _swap(self, key: str, value: str) -> bool:
        previous, self.state[key] = self.state.get(key), value
        return value != previous


def _select_ids(source: Source, table: SourceTable) -> DataFrame:
    if table is CART_ITEMS:
        return source.current(table).agg(F.max("added_at").alias(table.name))
    if table is CATEGORIES:
        digest = table_digest(row_fingerprint(*CATEGORIES.fields))
        return source.current(table).agg(digest.alias(table.name))
    return source.states(table).selectExpr(f"id AS {table.name}")


@dataclass(frozen=True)
class Lifecycle:
    """A record type's fact table, status dimension and open (non-terminal) statuses."""

    fact: Table
    record_id: str
    statuses: Table
    open_labels: tuple[str, ...]

    def open_in_warehouse(self, snapshot: Snapshot) -> DataFrame:
        """Return IDs of open warehouse records. The filter is pushed down to the Parquet scan."""
        keys = ", ".join(
            str(self.statuses.labels.index(label) + 1) for label in self.open_labels
        )
        open_df = snapshot.read(self.fact).filter(
            f"{self.statuses.surrogate} IN ({keys})"
        )
        return open_df.selectExpr(f"{self.record_id} AS id")

    def open_in_source(self, df: DataFrame) -> DataFrame:
        """Return IDs of source records with an open status."""
        is_open = canonical_label("status", self.open_labels).isNotNull()
        return df.filter(is_open).select("id")


LIFECYCLES: Mapping[SourceTable, Lifecycle] = {
    ORDERS: Lifecycle(
        schema.FACT_SALES,
        "order_id",
        schema.DIM_ORDER_STATUS,
        labels.OPEN_ORDER_STATUSES,
    ),
    PAYMENTS: Lifecycle(
        schema.FACT_PAYMENT,
        "payment_id",
        schema.DIM_PAYMENT_STATUS,
        labels.OPEN_PAYMENT_STATUSES,
    ),
    SHIPMENTS: Lifecycle(
        schema.FACT_SHIPMENT,
        "shipment_id",
        schema.DIM_SHIPMENT_STATUS,
        labels.OPEN_SHIPMENT_STATUSES,
    ),
    RETURNS: Lifecycle(
        schema.FACT_RETURN,
        "return_id",
        schema.DIM_RETURN_STATUS,
        labels.OPEN_RETURN_STATUSES,
    ),
}


@dataclass(frozen=True)
class Progress:
    """State from previous runs that is needed to resume incremental extraction.

    `products` is the latest product index and `coupons` holds the last seen coupon definitions.
    """

    state: Mapping[str, str]
    products: DataFrame
    coupons: DataFrame
    open_ids: Callable[[SourceTable], DataFrame]

    @classmethod
    def of_warehouse(cls, snapshot: Snapshot) -> "Progress":
        """Resume from the state stored in a warehouse snapshot."""
        return cls(
            snapshot.state,
            snapshot.read(schema.PRODUCT_INDEX),
            snapshot.read(schema.COUPON_INDEX),
            lambda table: LIFECYCLES[table].open_in_warehouse(snapshot),
        )

    @classmethod
    def after_reading(
        cls,
        baseline: Source,
        tables: Sequence[SourceTable] = (*ID_TABLES, CART_ITEMS, CATEGORIES),
    ) -> "Progress":
        """Resume from an earlier source snapshot, as if a single run had read it in full."""
        positions = Positions({})
        positions.advance_past(baseline, tables)
        return cls(
            positions.state,
            build_product_index(baseline),
            baseline.coupons(),
            lambda table: LIFECYCLES[table].open_in_source(baseline.current(table)),
        )


def build_product_index(source: Source) -> DataFrame:
    """Return each product's row fingerprint, tag link fingerprint and small columns.

    Text columns are hashed before the shuffle.
    """
    return merge_product_index(source.states(PRODUCTS))


def merge_product_index(
    states_df: DataFrame, existing_df: DataFrame | None = None
) -> DataFrame:
    """Build a product index, keeping entries from `existing_df` unless a newer state exists."""
    fingerprint = row_fingerprint(*(name for name in PRODUCTS.fields if name != "tags"))
    df = states_df.withColumn("fingerprint", fingerprint).drop(
        "name", "description", "version"
    )
    if existing_df is not None:
        df = df.union(existing_df.select(*df.columns))
    index_df = latest_per_key(df, PRODUCTS.key, POLLED_AT)
    return index_df.withColumn(
        "link_fingerprint", F.expr("xxhash64(sort_array(tags.tag_id))")
    )


def backlog_by_table(
    source: Source,
    positions: Positions,
    stats: Mapping[SourceTable, tuple[int, int]] | None = None,
) -> DataFrame:
    """Return the pending row count and maximum ID above each table's ID watermark.

    Tables with a precomputed `(pending_rows, max_id)` in `stats` are not scanned.
    """
    watermarks = {table: positions.watermark(table) for table in ID_TABLES}
    precomputed_rows = [
        (table.name, watermarks.pop(table), *stats[table]) for table in stats or ()
    ]
    backlog_dfs = [
        summarize_backlog(source.states_above(table, watermark), watermark).selectExpr(
            f"'{table.name}' AS source_table", "*"
        )
        for table, watermark in watermarks.items()
    ]
    schema_ddl = (
        "source_table string, watermark bigint, pending_rows bigint, max_id bigint"
    )
    return union_all(
        [literal_rows(source.spark, precomputed_rows, schema_ddl), *backlog_dfs]
    )
