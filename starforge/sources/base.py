"""Storage-independent interface for data sources."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from contextlib import AbstractContextManager
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.cleaning.catalog import get_latest_coupon_definitions
from starforge.operators.capture import filter_above_watermark
from starforge.operators.dedup import latest_per_key
from starforge.operators.ranges import covering_ranges, in_ranges, land_keys
from starforge.runtime.scratch import Landed
from starforge.sources.tables import (
    ORDER_COUPONS,
    POLLED_AT,
    SOURCE_TABLES,
    SourceTable,
)


class Source(ABC):
    """Base class for reading the twelve source tables with their declared schemas."""

    spark: SparkSession
    keeps_history: ClassVar[bool]

    @abstractmethod
    def states(self, table: SourceTable) -> DataFrame:
        """Return all ingested rows of a table, including historical versions and duplicates."""

    @abstractmethod
    def snapshot(
        self, tables: Sequence[SourceTable] = SOURCE_TABLES
    ) -> AbstractContextManager["Source"]:
        """Provide a consistent snapshot of `tables` for all reads inside the `with` block."""

    @abstractmethod
    def edition(self, table: SourceTable) -> str | None:
        """Return a change-detection fingerprint without transferring rows, if one is available."""

    def total_bytes(self) -> int:
        """Return the storage size of all tables in bytes, or 0 if unknown."""
        return 0

    def cursor(self, table: SourceTable) -> str | None:
        """Return the table's ingestion cursor for `states_since`, or None if unsupported."""
        return None

    def states_since(self, table: SourceTable, cursor: str) -> DataFrame | None:
        """Return row versions ingested after `cursor`, including late arrivals.

        Return None if they cannot be distinguished from earlier rows.
        """
        return None

    def coupons(self) -> DataFrame:
        """Return the current definition of every coupon in the source."""
        return get_latest_coupon_definitions(self.current(ORDER_COUPONS))

    def tag_lists(self, products: DataFrame) -> DataFrame:
        """Return rows whose `tags` cover every tag in the source, given all current products."""
        return products

    def current(self, table: SourceTable) -> DataFrame:
        """Return the latest version of each record."""
        return latest_per_key(self.states(table), table.key, POLLED_AT)

    def fetch(self, table: SourceTable, ids: DataFrame) -> DataFrame:
        """Return the latest version of each record listed in the single-column DataFrame `ids`."""
        return latest_per_key(
            self.states_with(table, "id", land_keys(ids)), table.key, POLLED_AT
        )

    def states_above(self, table: SourceTable, watermark: int | None) -> DataFrame:
        """Return row versions whose id exceeds `watermark`, or all of them if it is None."""
        return filter_above_watermark(self.states(table), watermark)

    def states_with(self, table: SourceTable, column: str, keys: Landed) -> DataFrame:
        """Return row versions whose `column` value is in `keys`."""
        if not keys.count:
            return self.states(table).limit(0)
        candidates = self._states_around(table, column, keys)
        return candidates.join(keys.rows, F.expr(f"{column} = key"), "left_semi")

    def _states_around(
        self, table: SourceTable, column: str, keys: Landed
    ) -> DataFrame:
        """Return a superset of `states_with`, using range predicates pushed down to the scan."""
        return self.states(table).filter(in_ranges(column, covering_ranges(keys)))
