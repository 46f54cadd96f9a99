"""Warehouse tables stored as plain Parquet and written by runs that publish atomically.

A run writes only its changes, to `<table>/run=<id>/action=<inserted|updated|...>/`, and never
modifies existing files. Its manifest lists every table's partitions and the job's read offsets.
Readers use the manifest of the last successful run, so data and offsets are committed together.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starforge.operators.merge import (
    ACTION_COLUMN,
    DELETED,
    INSERTED,
    REJECTED,
    UNCHANGED,
    UPDATED,
)
from starforge.operators.ranges import Range, in_ranges
from starforge.operators.validation import REASON, RULE
from starforge.runtime.files import Folder
from starforge.runtime.frames import ddl
from starforge.runtime.parallel import memoize
from starforge.runtime.scratch import scratch_dir
from starforge.warehouse.runs import (
    DEFAULT_LEASE_SECONDS,
    FAILED,
    MANUAL,
    SUCCESS,
    RunLog,
)
from starforge.warehouse.table import Table

# Column in compacted parts that holds the id of the run that last changed each row.
CHANGED_IN = "changed_in"

_PERIOD = "period"
_STORED_ACTIONS = (INSERTED, UPDATED, DELETED)


class RunSupersededError(RuntimeError):
    """The run cannot publish because its lease expired and a later run marked it as failed."""


@dataclass(frozen=True)
class Part:
    """Metadata for one run's write to one table: row counts per action and net row count change.

    A part holds the changes of runs `first_change` to `last_change`: only its own run, unless it
    compacts earlier parts. `span` is the range of the first key column, if that is an integer.
    """

    run_id: int
    inserted: int
    updated: int
    deleted: int
    growth: int
    first_change: int
    last_change: int
    span: Sequence[int] = ()

    @classmethod
    def of_run(
        cls, run_id: int, inserted: int, updated: int, deleted: int, **overrides
    ) -> "Part":
        """Create a part for a single run's changes, applying any field `overrides`."""
        defaults = {
            "growth": inserted - deleted,
            "first_change": run_id,
            "last_change": run_id,
        }
        return cls(run_id, inserted, updated, deleted, **defaults | overrides)

    @property
    def rows(self) -> int:
        """The total number of rows in the part's files."""
        return self.inserted + self.updated + self.deleted


class Snapshot:
    """The tables and job state as of one run, isolated from later runs."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        run_id: int,
        parts: Mapping[str, Sequence[Part]],
        state: Mapping[str, str],
    ):
        self.spark = spark
        self.location = location
        self.run_id = run_id
        self.parts = dict(parts)
        self.state = dict(state)
        self._scan = memoize(self._list_files)

    def row_count(self, table: Table) -> int:
        """Return the table's row count from metadata, without scanning it."""
        return sum(part.growth for part in self.parts.get(table.name, ()))

    def key_span(self, table: Table) -> Range | None:
        """Return the bounds of the table's first key column, if available from metadata."""
        spans = [part.span for part in self.parts.get(table.name, ())]
        return (
            (min(map(min, spans)), max(map(max, spans)))
            if spans and all(spans)
            else None
        )

    def read(
        self, table: Table, key_ranges: Sequence[Range] | None = None
    ) -> DataFrame:
        """Read the table's current rows, optionally filtering the first key column to `key_ranges`."""
        df = self._standing(table, self.parts.get(table.name, ()), (INSERTED, UPDATED))
        if key_ranges is not None:
            df = df.filter(in_ranges(table.key[0], key_ranges))
            if span := table.period_span:
                period_ranges = [
                    (start // span, end // span) for start, end in key_ranges
                ]
                df = df.filter(in_ranges(_PERIOD, period_ranges))
        return df.drop("run", "action", _PERIOD)

    def changed_since(self, table: Table, run_id: int) -> bool:
        """Return whether any run after `run_id` changed the table."""
        return any(part.last_change > run_id for part in self.parts.get(table.name, ()))

    def rewritten_since(self, table: Table, run_id: int) -> bool:
        """Return whether all of the table's data postdates `run_id`, so `changes` returns all of it."""
        return all(
            part.first_change > run_id for part in self.parts.get(table.name, ())
        )

    def changes(self, table: Table, after_run: int) -> DataFrame:
        """Return the latest change per key since run `after_run`, with its `run` and `action`."""
        parts = [
            part
            for part in self.parts.get(table.name, ())
            if part.last_change > after_run
        ]
        return self._standing(table, parts, _STORED_ACTIONS).filter(
            f"run > {after_run}"
        )

    def rows_of(self, table: Table, parts: Sequence[Part]) -> DataFrame:
        """Read all rows in `parts`, including superseded ones, with their `run` and `action`."""
        return self._scan(table, self._folders(table, parts, _STORED_ACTIONS))

    def file_count(self, table: Table) -> int:
        """Return the number of data files in the table."""
        return len(self.rows_of(table, self.parts.get(table.name, ())).inputFiles())

    def _standing(
        self, table: Table, parts: Sequence[Part], actions: Sequence[str]
    ) -> DataFrame:
        """Return the rows not superseded by a later run (merge-on-read).

        The anti join uses only the keys of updated and deleted rows. As long as there are few,
        Spark broadcasts them and the table itself is not shuffled.
        """
        df = self._scan(table, self._folders(table, parts, actions))
        # An insert can only supersede the tombstone of an earlier delete.
        includes_tombstones = DELETED in actions and any(
            part.deleted for part in parts[:-1]
        )
        superseding_actions = (
            _STORED_ACTIONS if includes_tombstones else (UPDATED, DELETED)
        )
        superseding_paths = self._folders(table, parts[1:], superseding_actions)
        if not superseding_paths:
            return df
        superseding_keys_df = self._scan(table, superseding_paths).selectExpr(
            *(f"{name} AS _later_{name}" for name in (*table.key, "run"))
        )
        key_condition = " AND ".join(f"{name} = _later_{name}" for name in table.key)
        return df.join(
            superseding_keys_df,
            F.expr(f"{key_condition} AND run < _later_run"),
            "left_anti",
        )

    def _folders(
        self, table: Table, parts: Sequence[Part], actions: Sequence[str]
    ) -> tuple:
        return tuple(
            f"{self.location}/{table.name}/run={part.run_id}/action={action}"
            for part in parts
            for action in actions
            if getattr(part, action)
        )

    def _list_files(self, table: Table, paths: Sequence[str]) -> DataFrame:
        columns = {**table.columns, "run": "bigint", "action": "string"}
        if table.period_span:
            columns[_PERIOD] = "bigint"
        if not paths:
            null_exprs = [
                f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in columns.items()
            ]
            return self.spark.range(0).selectExpr(*null_exprs).limit(0)
        reader = self.spark.read.schema(ddl({CHANGED_IN: "bigint", **columns}))
        df = reader.option("basePath", f"{self.location}/{table.name}").parquet(*paths)
        last_change_expr = f"coalesce({CHANGED_IN}, run) AS run"
        return df.selectExpr(
            *(last_change_expr if name == "run" else name for name in columns)
        )


class Run(Snapshot):
    """A write transaction that reads its own writes. Other readers see them only after `publish`.

    As a context manager, a run publishes when the block ends and is logged as failed if it raises.
    """

    def __init__(self, warehouse: "Warehouse", trigger: str):
        run_id = warehouse.runs.start(trigger)
        self.published = warehouse.snapshot()
        super().__init__(
            warehouse.spark,
            warehouse.location,
            run_id,
            self.published.parts,
            self.published.state,
        )
        self._warehouse = warehouse
        self._rejecting: list[Table] = []
        self._heartbeat = warehouse.runs.keep_alive(run_id)

    def __enter__(self) -> "Run":
        return self

    def __exit__(self, exc_type, exc, traceback) -> None:
        try:
            if exc is None:
                self.publish()
            else:
                self._warehouse.runs.finish(
                    self.run_id, FAILED, f"{exc_type.__name__}: {exc}"
                )
        finally:
            self.stop_heartbeat()

    def last_key(self, table: Table) -> int:
        """Return the highest surrogate key ever assigned for a table."""
        return int(self.state.get(f"key:{table.name}", 0))

    def write(
        self, table: Table, changes_df: DataFrame, **extra_conditions: str
    ) -> dict[str, int]:
        """Write a change set. Call at most once per table per run.

        Returns row counts per action and per SQL condition in `extra_conditions`. They are observed
        in the write stage, where Spark counts a retried task only once.
        """
        conditions = {
            action: f"{ACTION_COLUMN} = '{action}'"
            for action in (*_STORED_ACTIONS, UNCHANGED, REJECTED)
        }
        metric_exprs = [
            f"count_if({cond}) AS {name}"
            for name, cond in (conditions | extra_conditions).items()
        ]
        if table.surrogate:
            metric_exprs.append(f"coalesce(max({table.surrogate}), 0) AS last_key")
        if table.key and table.columns[table.key[0]] in ("int", "bigint"):
            metric_exprs += [
                f"min({table.key[0]}) AS lowest",
                f"max({table.key[0]}) AS highest",
            ]
        column_exprs = [
            f"CAST({name} AS {dtype}) AS {name}"
            for name, dtype in table.columns.items()
        ]
        if table.origin and RULE in changes_df.columns:
            column_exprs += [
                f"IF({RULE} IS NULL, NULL, string({table.origin.source_id})) AS source_id",
                f"{RULE} AS rule_name",
                f"{REASON} AS reject_reason",
            ]
        if CHANGED_IN in changes_df.columns:
            column_exprs.append(CHANGED_IN)
        partition_columns = {"action": ACTION_COLUMN}
        if table.period_span:
            partition_columns[_PERIOD] = f"{table.key[0]} div {table.period_span}"
        observation = Observation()
        (
            changes_df.observe(observation, *map(F.expr, metric_exprs))
            .filter(f"{ACTION_COLUMN} != '{UNCHANGED}'")
            .selectExpr(
                *column_exprs,
                *(f"{expr} AS {name}" for name, expr in partition_columns.items()),
            )
            .sortWithinPartitions(*partition_columns, *table.key)
            .write.partitionBy(*partition_columns)
            .parquet(self._own_folder(table))
        )
        metrics = dict(observation.get)
        self._record(table, metrics)
        return metrics

    def append(self, table: Table, rows: DataFrame) -> dict[str, int]:
        """Append rows that are known to be new. A missing `run_id` column defaults to this run's id."""
        if "run_id" in table.columns and "run_id" not in rows.columns:
            rows = rows.withColumn("run_id", F.lit(self.run_id))
        return self.write(table, rows.withColumn(ACTION_COLUMN, F.lit(INSERTED)))

    def replace(self, table: Table, rows: DataFrame) -> dict[str, int]:
        """Overwrite the table with `rows`."""
        self.parts[table.name] = []
        return self.append(table, rows)

    def supersede(
        self, table: Table, parts: Sequence[Part], net_changes_df: DataFrame
    ) -> None:
        """Replace a table's latest parts with a single part containing their net changes."""
        older_parts = self.parts[table.name][: -len(parts)]
        self.write(table, net_changes_df)
        compacted_part = replace(
            self.written(table),
            growth=sum(part.growth for part in parts),
            first_change=parts[0].first_change,
            last_change=parts[-1].last_change,
        )
        self.parts[table.name] = [*older_parts, compacted_part]

    def written(self, table: Table) -> Part | None:
        """Return the part that this run wrote to a table, if any."""
        parts = self.parts.get(table.name, ())
        return parts[-1] if parts and parts[-1].run_id == self.run_id else None

    def turned_away(self, table: Table) -> DataFrame:
        """Return this run's rejected rows for a table, with their source id, rule and reason."""
        reject_columns = dict.fromkeys(
            ("source_id", "rule_name", "reject_reason"), "string"
        )
        path = f"{self._own_folder(table)}/action={REJECTED}"
        reject_table = Table(table.name, {**table.columns, **reject_columns})
        return self._scan(reject_table, (path,) if table in self._rejecting else ())

    def rejects(self) -> list[DataFrame]:
        """Return reject log entries for all rows that this run rejected."""
        return [
            self.turned_away(table).selectExpr(
                f"'{table.origin.source_table}' AS source_table",
                "source_id",
                "rule_name",
                "reject_reason AS reason",
            )
            for table in sorted(self._rejecting, key=lambda table: table.name)
        ]

    def publish(self) -> None:
        """Atomically commit the run's tables and state, making them visible to readers."""
        tables = {name: list(map(asdict, parts)) for name, parts in self.parts.items()}
        manifest = {"tables": tables, "state": self.state}
        self._warehouse.manifests.write(f"{self.run_id}.json", json.dumps(manifest))
        if not self._warehouse.runs.finish(self.run_id, SUCCESS):
            raise RunSupersededError(
                f"run {self.run_id} was marked failed by a later start"
            )

    def stop_heartbeat(self) -> None:
        """Stop sending heartbeats, as a killed process would. An unfinished run's lease then expires."""
        self._heartbeat.set()

    def _own_folder(self, table: Table) -> str:
        return f"{self.location}/{table.name}/run={self.run_id}"

    def _record(self, table: Table, metrics: Mapping[str, int]) -> None:
        if any(metrics[action] for action in _STORED_ACTIONS):
            span = [
                metrics[bound]
                for bound in ("lowest", "highest")
                if metrics.get(bound) is not None
            ]
            part = Part.of_run(
                self.run_id, *map(metrics.get, _STORED_ACTIONS), span=span
            )
            self.parts[table.name] = [*self.parts.get(table.name, ()), part]
        if table.surrogate:
            self.state[f"key:{table.name}"] = str(
                max(self.last_key(table), metrics["last_key"])
            )
        if metrics[REJECTED]:
            self._rejecting.append(table)


class Warehouse:
    """A directory of tables with one writer at a time and any number of concurrent readers."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        lease_seconds: float = DEFAULT_LEASE_SECONDS,
    ):
        self.spark = spark
        self.location = location.rstrip("/")
        self.runs = RunLog(spark, f"{self.location}/runs", lease_seconds)
        self.manifests = Folder(spark, f"{self.location}/runs/manifests")

    @classmethod
    def at_or_temporary(
        cls, spark: SparkSession, location: str | None = None
    ) -> "Warehouse":
        """Open the warehouse at `location`, or an empty temporary one scoped to the application."""
        return cls(spark, location or scratch_dir(spark, "warehouse"))

    def start(self, trigger: str = MANUAL) -> Run:
        """Start a run. If another is active, raise `RunInProgressError` without writing anything."""
        return Run(self, trigger)

    def snapshot(self) -> Snapshot:
        """Return the last successful run's snapshot, or an empty one with run id 0 if there is none."""
        run_id = self.runs.last_success()
        if run_id is None:
            return Snapshot(self.spark, self.location, 0, {}, {})
        manifest = json.loads(self.manifests.read(f"{run_id}.json"))
        tables = manifest["tables"]
        parts = {
            name: [Part.of_run(**part) for part in tables[name]] for name in tables
        }
        return Snapshot(self.spark, self.location, run_id, parts, manifest["state"])

    def read(self, table: Table) -> DataFrame:
        """Read a table's published rows. Use `snapshot` for consistent reads across tables."""
        return self.snapshot().read(table)
