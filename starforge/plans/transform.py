"""Map warehouse tables to their cleaning steps, for a staged batch or the full history."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.cleaning import catalog, parties, transactions
from starforge.operators.dedup import DEDUP_RULE, DUPLICATE_FLAG_COLUMN
from starforge.operators.history import (
    MAX_EFFECTIVE_DATE,
    VALIDITY_COLUMNS,
    with_version_at_event_time,
)
from starforge.operators.joins import lookup
from starforge.operators.validation import (
    Rule,
    valid_rows,
    build_reject_log,
    record_id,
    apply_rules,
)
from starforge.plans.extract import OVERWRITTEN_TABLES, Batch
from starforge.runtime.parallel import memoize, run_parallel
from starforge.runtime.scratch import Landed, materialize
from starforge.sources.base import Source
from starforge.sources.tables import (
    ADDRESSES,
    CART_ITEMS,
    CATEGORIES,
    ORDER_COUPONS,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    POLLED_AT,
    PRODUCTS,
    RETURNS,
    REVIEWS,
    SHIPMENTS,
    SOURCE_TABLES,
    USERS,
    SourceTable,
)
from starforge.warehouse import schema
from starforge.warehouse.table import Table

CLEANED_TABLES = tuple(table for table in schema.STAR_TABLES if table.origin)

# Dimension references that facts inherit from their parent order or product.
PARENT_REFERENCES = (schema.CUSTOMER, schema.GEOGRAPHY, schema.SELLER)

# Source tables for each warehouse table, with the primary input first.
INPUTS = {
    schema.DIM_CUSTOMER: (USERS,),
    schema.DIM_SELLER: (PRODUCTS, USERS),
    schema.DIM_GEOGRAPHY: (ADDRESSES,),
    schema.DIM_COUPON: (ORDER_COUPONS,),
    schema.DIM_TAG: (PRODUCTS,),
    schema.DIM_CARRIER: (SHIPMENTS, ORDERS),
    schema.DIM_PRODUCT: (PRODUCTS, CATEGORIES),
    schema.BRIDGE_PRODUCT_TAG: (PRODUCTS, CATEGORIES),
    schema.FACT_SALES: (ORDER_ITEMS, ORDERS, PRODUCTS, ORDER_COUPONS),
    schema.FACT_ORDER_COUPON: (ORDER_COUPONS, ORDERS),
    schema.FACT_PAYMENT: (PAYMENTS, ORDERS),
    schema.FACT_SHIPMENT: (SHIPMENTS, ORDERS),
    schema.FACT_RETURN: (RETURNS, ORDER_ITEMS, ORDERS, PRODUCTS),
    schema.FACT_REVIEW: (REVIEWS,),
    schema.FACT_INVENTORY_DAILY: (PRODUCTS,),
    schema.FACT_CART_ITEM: (CART_ITEMS,),
}


def main_input(table: Table) -> SourceTable:
    """Return the primary source table for a warehouse table."""
    return INPUTS[table][0]


def clean_columns(table: Table) -> list[str]:
    """Return a table's columns after cleaning, with natural keys instead of surrogate keys."""
    natural_keys = {reference.key: reference.natural for reference in table.references}
    added_by_load = (table.surrogate, POLLED_AT, *VALIDITY_COLUMNS)
    names = [
        natural_keys.get(name, name)
        for name in table.columns
        if name not in added_by_load
    ]
    return list(dict.fromkeys(names))


class ParentLookups:
    """Order and product lookups shared across facts, each prepared by `enrich` on first use."""

    def __init__(
        self,
        transform: "Transform",
        enrich: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        self.headers = memoize(
            lambda: enrich(transactions.select_order_headers(transform.related(ORDERS)))
        )
        self.sellers = memoize(
            lambda: enrich(
                transactions.select_product_sellers(transform.related(PRODUCTS))
            )
        )


class Transform(ABC):
    """Cleans source records for any warehouse table. Only the category tree is computed eagerly."""

    def __init__(self):
        self.tree = memoize(
            lambda: catalog.flatten_categories(self.related(CATEGORIES))
        )

    @abstractmethod
    def input(self, table: Table) -> DataFrame:
        """Return the raw records to load into a warehouse table."""

    @abstractmethod
    def related(self, table: SourceTable) -> DataFrame:
        """Return the current records of a source table that the input records may reference."""

    def has_input(self, table: Table) -> bool:
        """Return False if the table is known to have nothing to load."""
        return True

    def clean(self, table: Table, parents: ParentLookups | None = None) -> DataFrame:
        """Return the cleaned rows for a warehouse table with their validation results."""
        df = self.input(table)
        parents = parents or ParentLookups(self)
        match table:
            case schema.DIM_CUSTOMER:
                return parties.clean_customers(df)
            case schema.DIM_SELLER:
                return parties.clean_sellers(df, self.related(USERS))
            case schema.DIM_GEOGRAPHY:
                return parties.clean_geography(df)
            case schema.DIM_COUPON:
                return catalog.clean_coupons(df)
            case schema.DIM_TAG:
                return self._tags(df)
            case schema.DIM_CARRIER:
                return transactions.extract_carriers(
                    self.clean(schema.FACT_SHIPMENT, parents)
                )
            case schema.DIM_PRODUCT:
                return catalog.clean_products(df, self.tree())
            case schema.BRIDGE_PRODUCT_TAG:
                return self._tag_links(df)
            case schema.FACT_SALES:
                return self._sales(df, parents)
            case schema.FACT_ORDER_COUPON:
                return transactions.clean_order_coupons(df, parents.headers())
            case schema.FACT_PAYMENT:
                return transactions.clean_payments(df, parents.headers())
            case schema.FACT_SHIPMENT:
                return transactions.clean_shipments(df, parents.headers())
            case schema.FACT_RETURN:
                lookups = run_parallel(
                    df.sparkSession, parents.headers, parents.sellers
                )
                return transactions.clean_returns(
                    df, self.related(ORDER_ITEMS), *lookups
                )
            case schema.FACT_REVIEW:
                return transactions.clean_reviews(df)
            case schema.FACT_INVENTORY_DAILY:
                return self._stock(df)
            case schema.FACT_CART_ITEM:
                return transactions.clean_cart_items(df)
        raise ValueError(f"{table.name} is not loaded from the source")

    def _sales(self, lines_df: DataFrame, parents: ParentLookups) -> DataFrame:
        lookups = run_parallel(
            lines_df.sparkSession,
            lambda: transactions.with_discounts(
                parents.headers(), self.related(ORDER_COUPONS)
            ),
            parents.sellers,
        )
        return transactions.clean_sales(lines_df, *lookups)

    def _tags(self, products_df: DataFrame) -> DataFrame:
        return catalog.clean_tags(products_df)

    @abstractmethod
    def _tag_links(self, products_df: DataFrame) -> DataFrame:
        """Return product-tag links with a `day` column for looking up the product version."""

    @abstractmethod
    def _stock(self, products_df: DataFrame) -> DataFrame:
        """Return inventory levels, each for one `day` or a range from `day` through `last_day`."""


class HistoryTransform(Transform):
    """Cleans all current source records.

    Sellers, product versions, tag links and inventory are derived from the full product history.
    """

    def __init__(self, source: Source):
        super().__init__()
        self._source = source
        self._lines = partial(source.current, ORDER_ITEMS)

    def expect(self, tables: Collection[Table]) -> None:
        """Declare the tables to clean so sales and returns can share materialized order lines."""
        if schema.FACT_SALES in tables and schema.FACT_RETURN in tables:
            self._lines = memoize(
                lambda: materialize(self._source.current(ORDER_ITEMS))
            )

    def input(self, table: Table) -> DataFrame:
        if main_input(table) is PRODUCTS and table is not schema.DIM_TAG:
            return self._source.states(PRODUCTS)
        return (
            self._lines()
            if table is schema.FACT_SALES
            else _current_input(self._source, table)
        )

    def related(self, table: SourceTable) -> DataFrame:
        return self._lines() if table is ORDER_ITEMS else self._source.current(table)

    def _tag_links(self, products_df: DataFrame) -> DataFrame:
        states_df = valid_rows(self.clean(schema.DIM_PRODUCT))
        tracked_cols = list(schema.TRACKED_PRODUCT_COLUMNS)
        tags_df = catalog.explode_tags(products_df)
        links_df = with_version_at_event_time(
            tags_df, states_df, "product_id", POLLED_AT, tracked_cols
        )
        links_df = links_df.selectExpr(
            "product_id", "tag_id", "effective_from AS day"
        ).distinct()
        # A warehouse may still contain a tag that is no longer used by any product.
        in_use_df = self.clean(schema.DIM_TAG).selectExpr("tag_id", "true AS _in_use")
        orphan_rule = Rule(
            schema.ORPHAN_KEY, "_in_use IS NULL", "unresolved dimensions: tag"
        )
        return apply_rules(lookup(links_df, in_use_df, "tag_id"), [orphan_rule]).drop(
            "_in_use"
        )

    def _stock(self, products_df: DataFrame) -> DataFrame:
        return catalog.clean_stock_spans(products_df, schema.FIRST_DAY, schema.LAST_DAY)


class SnapshotTransform(Transform):
    """Cleans one state per record, treated as current on `run_date`."""

    def __init__(self, run_date: date):
        super().__init__()
        self._run_date = run_date

    def _tag_links(self, products_df: DataFrame) -> DataFrame:
        return catalog.clean_product_tags(products_df).withColumn(
            "day", F.lit(MAX_EFFECTIVE_DATE)
        )

    def _stock(self, products_df: DataFrame) -> DataFrame:
        return catalog.clean_inventory(products_df, self._run_date)


class CurrentTransform(SnapshotTransform):
    """Cleans the current state of every record, read directly from the source."""

    def __init__(self, source: Source, run_date: date):
        super().__init__(run_date)
        self._source = source

    def input(self, table: Table) -> DataFrame:
        return _current_input(self._source, table)

    def related(self, table: SourceTable) -> DataFrame:
        return self._source.current(table)


class SelectedRecordsTransform(SnapshotTransform):
    """Cleans a subset of warehouse tables using caller-supplied input and related records."""

    def __init__(
        self,
        inputs: Mapping[Table, Landed],
        related: Mapping[SourceTable, DataFrame],
        run_date: date,
    ):
        super().__init__(run_date)
        self._inputs = inputs
        self._related = related

    def input(self, table: Table) -> DataFrame:
        return self._inputs[table].rows

    def related(self, table: SourceTable) -> DataFrame:
        return self._related[table]

    def has_input(self, table: Table) -> bool:
        return table in self._inputs and self._inputs[table].count > 0


class BatchTransform(SnapshotTransform):
    """Cleans one extracted batch. `up_to_date_tables` already contain their batch records."""

    def __init__(
        self, batch: Batch, run_date: date, up_to_date_tables: Collection[Table] = ()
    ):
        super().__init__(run_date)
        self._batch = batch
        self._settled = up_to_date_tables

    def input(self, table: Table) -> DataFrame:
        return self._landed(table).rows

    def related(self, table: SourceTable) -> DataFrame:
        return self._batch.parents(table)

    def has_input(self, table: Table) -> bool:
        return table not in self._settled and self._landed(table).count > 0

    def repeated_deliveries(self) -> list[DataFrame]:
        """Build reject log entries for duplicate records. The first copy is still loaded.

        Orders, carts and categories are skipped because they are overwritten. Copies of an invalid
        user or product all fail the same validation rule, so they are not logged as duplicates.
        """
        dedup_rules = [
            Rule(DEDUP_RULE, "true", "the record was delivered more than once")
        ]
        log_dfs = []
        for table in SOURCE_TABLES:
            landed = self._batch.selected[table]
            if table in OVERWRITTEN_TABLES or not landed.count:
                continue
            duplicates_df = landed.rows.filter(DUPLICATE_FLAG_COLUMN)
            if table is USERS:
                duplicates_df = valid_rows(
                    parties.clean_customers(duplicates_df)
                ).selectExpr("user_id AS id")
            elif table is PRODUCTS:
                duplicates_df = valid_rows(
                    apply_rules(duplicates_df, catalog.PRODUCT_RULES)
                )
            log_dfs.append(
                build_reject_log(
                    apply_rules(duplicates_df, dedup_rules),
                    table.name,
                    record_id(table.key),
                )
            )
        bridge = schema.BRIDGE_PRODUCT_TAG
        if self.has_input(bridge):
            duplicate_links_df = apply_rules(
                self.clean(bridge).filter("listed > 1"), dedup_rules
            )
            log_dfs.append(
                build_reject_log(
                    duplicate_links_df,
                    bridge.origin.source_table,
                    bridge.origin.source_id,
                )
            )
        return log_dfs

    def _tags(self, tags_df: DataFrame) -> DataFrame:
        """Return tags unchanged, since extraction already cleaned them for change detection."""
        return tags_df

    def _landed(self, table: Table) -> Landed:
        match table:
            case schema.DIM_COUPON:
                return self._batch.coupons.definitions
            case schema.DIM_TAG:
                return self._batch.catalog.tags
            case schema.BRIDGE_PRODUCT_TAG:
                return self._batch.catalog.relinked
            case schema.FACT_INVENTORY_DAILY:
                return self._batch.catalog.stock
        return self._batch.selected[main_input(table)]


def _current_input(source: Source, table: Table) -> DataFrame:
    if table is schema.DIM_COUPON:
        return source.coupons()
    df = source.current(main_input(table))
    return source.tag_lists(df) if table is schema.DIM_TAG else df
