"""Query the star schema by business columns, from a warehouse or directly from a source.

A report specifies the columns it needs from a fact: measures, natural keys such as `user_id`,
`day`, or dimension attributes such as `country`. Only the joins that supply them are planned.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.cleaning.catalog import PRODUCT_RULES, explode_spans_by_day
from starforge.functions.dates import date_of_key
from starforge.operators.dedup import reject_unique_conflicts
from starforge.operators.history import (
    MIN_EFFECTIVE_DATE,
    MAX_EFFECTIVE_DATE,
    VALIDITY_COLUMNS,
    build_scd2_versions,
)
from starforge.operators.joins import lookup, lookup_version
from starforge.operators.validation import valid_rows, apply_rules
from starforge.plans.transform import PARENT_REFERENCES, HistoryTransform, ParentLookups
from starforge.runtime.files import Folder
from starforge.runtime.parallel import memoize, run_parallel
from starforge.runtime.scratch import materialize
from starforge.sources.base import Source
from starforge.sources.polled import PolledSource
from starforge.sources.tables import POLLED_AT, PRODUCTS
from starforge.warehouse.fixed import build_static_dimension
from starforge.warehouse.keys import (
    attach_keys,
    attributes_of,
    key_rules,
    restore_natural_keys,
)
from starforge.warehouse.schema import (
    DIM_PRODUCT,
    FACT_INVENTORY_DAILY,
    FACT_SALES,
    STATIC_DIMENSIONS,
    PRODUCT,
    TRACKED_PRODUCT_COLUMNS,
)
from starforge.warehouse.store import Snapshot, Warehouse
from starforge.warehouse.table import Reference, Table

# SCD2 versions have no gaps, so an existence check is enough unless a specific version is needed.
# This avoids building the product history and the category tree.
_ANY_VERSION = Reference(PRODUCT.role, DIM_PRODUCT, PRODUCT.natural, PRODUCT.key)


class Star(ABC):
    """Interface for reading facts and dimensions by natural key."""

    # Join keys that `with_version` uses to match a dated fact row to its product version.
    version_columns = ("product_id", "effective_from")

    @abstractmethod
    def dimension(self, table: Table) -> DataFrame:
        """Return the members of a dimension."""

    @abstractmethod
    def fact(self, table: Table, *columns: str) -> DataFrame:
        """Return the given columns for every row of a fact or bridge table."""

    @abstractmethod
    def stock_spans(self, *columns: str) -> DataFrame:
        """Return daily inventory as date ranges from `day` through `last_day`."""

    @abstractmethod
    def total_bytes(self) -> int:
        """Return the total size of the underlying files in bytes."""

    def facts(self, columns_by_table: Mapping[Table, Sequence[str]]) -> list[DataFrame]:
        """Read several fact tables together so they can share computation."""
        return [
            self.fact(table, *columns) for table, columns in columns_by_table.items()
        ]

    def with_version(self, fact_df: DataFrame, versions_df: DataFrame) -> DataFrame:
        """Join fact rows to their product versions. `fact_df` must include `version_columns`."""
        return lookup(fact_df, versions_df, self.version_columns)

    def sales(self, *columns: str) -> DataFrame:
        """Return non-cancelled order lines with their `net` revenue after discounts."""
        required_cols = dict.fromkeys(
            [*columns, "order_status", "subtotal", "allocated_discount"]
        )
        lines_df = self.fact(FACT_SALES, *required_cols).filter(
            "order_status != 'Cancelled'"
        )
        return lines_df.selectExpr(*columns, "subtotal - allocated_discount AS net")


class StoredStar(Star):
    """Star schema backed by a published warehouse snapshot."""

    def __init__(self, snapshot: Snapshot):
        self._snapshot = snapshot

    def dimension(self, table: Table) -> DataFrame:
        return self._snapshot.read(table)

    def fact(self, table: Table, *columns: str) -> DataFrame:
        df = restore_natural_keys(
            table, self._snapshot.read(table), self.dimension, columns
        )
        if "day" in columns:
            df = df.withColumn("day", date_of_key("date_key"))
        return df.select(*columns)

    def stock_spans(self, *columns: str) -> DataFrame:
        return self.fact(FACT_INVENTORY_DAILY, "day", *columns).withColumn(
            "last_day", F.col("day")
        )

    def total_bytes(self) -> int:
        return Folder(self._snapshot.spark, self._snapshot.location).total_bytes()


class DerivedStar(Star):
    """Star schema computed on the fly from a source, matching what a backfill would store.

    Only the narrow lookups are materialized. This lets facts share them and gives Spark the size
    statistics to choose a broadcast join before shuffling a fact.
    """

    version_columns = ("product_id", "day")

    def __init__(self, source: Source):
        self._source = source
        self.transform = HistoryTransform(source)
        self._parents = memoize(self._keyed_parents)
        self._lookup = memoize(self._land_lookup)

    def dimension(self, table: Table) -> DataFrame:
        if table in STATIC_DIMENSIONS:
            return build_static_dimension(self._source.spark, table)
        dim_df = valid_rows(self.transform.clean(table, self._parents()))
        if table is DIM_PRODUCT:
            tracked_cols = list(TRACKED_PRODUCT_COLUMNS)
            dim_df = build_scd2_versions(dim_df, "product_id", POLLED_AT, tracked_cols)
        return dim_df.select(
            *(name for name in table.columns if name != table.surrogate)
        )

    def fact(self, table: Table, *columns: str) -> DataFrame:
        df = valid_rows(self.screened(table, *columns))
        return (
            explode_spans_by_day(df) if table is FACT_INVENTORY_DAILY else df
        ).select(*columns)

    def facts(self, columns_by_table: Mapping[Table, Sequence[str]]) -> list[DataFrame]:
        self.transform.expect(columns_by_table)
        tasks = (
            partial(self.fact, table, *columns)
            for table, columns in columns_by_table.items()
        )
        return run_parallel(self._source.spark, *tasks)

    def stock_spans(self, *columns: str) -> DataFrame:
        spans_df = valid_rows(self.screened(FACT_INVENTORY_DAILY, *columns))
        return spans_df.select("day", *columns, "last_day")

    def total_bytes(self) -> int:
        return self._source.total_bytes()

    def with_version(self, fact_df: DataFrame, versions_df: DataFrame) -> DataFrame:
        return lookup_version(fact_df, versions_df, *self.version_columns)

    def screened(self, table: Table, *columns: str) -> DataFrame:
        """Return a fact's source records with final validation results and at least `columns`."""
        needs_version = bool(attributes_of(PRODUCT, columns))
        references = [
            _ANY_VERSION if ref is PRODUCT and not needs_version else ref
            for ref in table.references
        ]
        get_members = partial(self._members, columns)
        inherited_cols = [
            name for ref in PARENT_REFERENCES for name in attributes_of(ref, columns)
        ]
        df, *_ = run_parallel(
            self._source.spark,
            partial(self.transform.clean, table, self._parents(*inherited_cols)),
            *(
                partial(get_members, ref)
                for ref in references
                if not ref.dimension.labels
            ),
        )
        if needs_version:
            df = df.drop(PRODUCT.key)
        df = attach_keys(df, references, get_members, columns)
        if _ANY_VERSION in references:
            in_range = F.expr(
                f"day BETWEEN DATE '{MIN_EFFECTIVE_DATE}' AND DATE '{MAX_EFFECTIVE_DATE}'"
            )
            df = df.withColumn(PRODUCT.key, F.when(in_range, F.col(PRODUCT.key)))
        df = apply_rules(df, key_rules(references, table.dates))
        if table.unique:
            df = reject_unique_conflicts(df, df.limit(0), table.key[0], table.unique)
        return df

    def _keyed_parents(self, *attributes: str) -> ParentLookups:
        references = (*PARENT_REFERENCES, _ANY_VERSION)
        get_members = partial(self._members, attributes)
        return ParentLookups(
            self.transform,
            lambda df: materialize(
                attach_keys(df, references, get_members, attributes)
            ),
        )

    def _members(
        self, columns: Sequence[str], reference: Reference, *_: DataFrame
    ) -> DataFrame:
        attributes = (
            []
            if reference is _ANY_VERSION
            else attributes_of(reference, columns, VALIDITY_COLUMNS)
        )
        return self._lookup(reference, *attributes)

    def _land_lookup(self, reference: Reference, *attributes: str) -> DataFrame:
        """Materialize a dimension's keys and attributes with a placeholder surrogate key."""
        dimension = reference.dimension
        if reference is _ANY_VERSION:
            valid_df = valid_rows(
                apply_rules(self._source.states(PRODUCTS), PRODUCT_RULES)
            )
            dim_df = valid_df.selectExpr("id AS product_id").distinct()
        else:
            validity_cols = VALIDITY_COLUMNS if reference is PRODUCT else ()
            dim_df = self.dimension(dimension).select(
                dimension.key[0], *validity_cols, *attributes
            )
        return materialize(dim_df.withColumn(dimension.surrogate, F.lit(True)))


def open_star(spark: SparkSession, location: str) -> Star:
    """Open `location` as a published warehouse, falling back to polled source tables."""
    snapshot = Warehouse(spark, location).snapshot()
    return (
        StoredStar(snapshot)
        if snapshot.run_id
        else DerivedStar(PolledSource(spark, location))
    )
