"""Source backed by a directory of Parquet tables to which a poller appends record states."""

import json
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from datetime import datetime
from hashlib import sha256
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.dates import timestamp_ntz_literal
from starforge.runtime.files import Folder, parquet_columns
from starforge.runtime.frames import ddl
from starforge.runtime.parallel import map_parallel
from starforge.sources.base import Source
from starforge.sources.tables import POLLED_AT, SOURCE_TABLES, SourceTable


class MissingColumnsError(ValueError):
    """Raised when a source table is missing columns declared in its schema."""


@dataclass(frozen=True)
class PolledSource(Source):
    """Reads tables from `<folder>/<name>.parquet`, optionally only rows polled up to `as_of`."""

    keeps_history = True

    spark: SparkSession
    folder: str
    as_of: datetime | None = None
    _pinned: Mapping[SourceTable, DataFrame] = field(default_factory=dict, repr=False)

    def at(self, as_of: datetime | None) -> "PolledSource":
        """Return a copy of this source as of the given timestamp, or with no cutoff if None."""
        return replace(self, as_of=as_of)

    def states(self, table: SourceTable) -> DataFrame:
        df = self._delivered(table)
        if self.as_of is None:
            return df
        return df.filter(F.col(POLLED_AT) <= timestamp_ntz_literal(self.as_of))

    @contextmanager
    def snapshot(
        self, tables: Sequence[SourceTable] = SOURCE_TABLES
    ) -> Iterator["PolledSource"]:
        """Validate the tables' columns and yield a source pinned to their current file listings."""
        unpinned = [table for table in tables if table not in self._pinned]
        scans = map_parallel(self.spark, unpinned, self._checked_scan)
        yield replace(self, _pinned={**self._pinned, **scans})

    def edition(self, table: SourceTable) -> str:
        return self.cursor(table)

    def total_bytes(self) -> int:
        folders = (Folder(self.spark, self._location(table)) for table in SOURCE_TABLES)
        return sum(folder.total_bytes() for folder in folders if folder.exists())

    def cursor(self, table: SourceTable) -> str:
        """Return a cursor based on file names and total size, since the poller only adds files."""
        files = sorted(self._delivered(table).inputFiles())
        digest = _digest(files, self._bytes(self._location(table)))
        return json.dumps([self.as_of and self.as_of.isoformat(), len(files), digest])

    def states_since(self, table: SourceTable, cursor: str) -> DataFrame | None:
        """Return rows from new files, plus rows in old files that the cursor's `as_of` excluded.

        New file names must sort after old ones, as timestamps and sequence numbers do.
        Returns None if they do not, if old files have changed, or if `as_of` has moved backwards.
        """
        cursor_as_of, file_count, digest = json.loads(cursor)
        previous_cutoff = (
            datetime.fromisoformat(cursor_as_of) if cursor_as_of else datetime.max
        )
        files = sorted(self._delivered(table).inputFiles())
        old_files = files[:file_count]
        new_files = [unquote(uri) for uri in files[file_count:]]
        old_bytes = self._bytes(self._location(table)) - sum(
            map(self._bytes, new_files)
        )
        if (
            _digest(old_files, old_bytes) != digest
            or (self.as_of or datetime.max) < previous_cutoff
        ):
            return None
        new_rows = (
            self._scan(table, *new_files)
            if new_files
            else self._delivered(table).limit(0)
        )
        if not cursor_as_of:
            return new_rows
        is_after_cutoff = F.col(POLLED_AT) > timestamp_ntz_literal(previous_cutoff)
        return (
            self.states(table)
            .filter(is_after_cutoff)
            .union(new_rows.filter(~is_after_cutoff))
        )

    def _delivered(self, table: SourceTable) -> DataFrame:
        return self._pinned[table] if table in self._pinned else self._scan(table)

    def _scan(self, table: SourceTable, *files: str) -> DataFrame:
        return self.spark.read.schema(ddl(table.columns)).parquet(
            *files or [self._location(table)]
        )

    def _bytes(self, location: str) -> int:
        return Folder(self.spark, location).total_bytes()

    def _checked_scan(self, table: SourceTable) -> DataFrame:
        # Spark would silently read a declared column as null if it is missing from the files.
        df = self._scan(table)
        files = df.inputFiles()
        actual_columns = (
            parquet_columns(self.spark, min(files)) if files else table.columns
        )
        missing_columns = [name for name in table.columns if name not in actual_columns]
        if missing_columns:
            raise MissingColumnsError(
                f"{table.name} lacks {', '.join(missing_columns)}"
            )
        return df

    def _location(self, table: SourceTable) -> str:
        return f"{self.folder}/{table.name}.parquet"


def _digest(files: Sequence[str], total_bytes: int) -> str:
    return sha256(repr([total_bytes, *files]).encode()).hexdigest()
