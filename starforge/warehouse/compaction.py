"""Compact the small parts that runs append to a table into one part to keep reads fast."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.operators.dedup import latest_per_key
from starforge.operators.merge import ACTION_COLUMN, DELETED, INSERTED, UPDATED
from starforge.runtime.parallel import map_parallel
from starforge.warehouse.store import CHANGED_IN, Part, Run, Warehouse
from starforge.warehouse.table import Table

# Skip a part while it has more than this many times the rows of all later parts combined. This
# limits write amplification: each row is rewritten only a logarithmic number of times.
_LARGE_PART_RATIO = 10
_ROWS_PER_FILE = 4_000_000


def compact(
    warehouse: Warehouse, tables: Iterable[Table], min_parts: int = 2
) -> list[Table]:
    """Compact recent parts in tables that have at least `min_parts` of them; return those tables.

    Compaction is a regular run: it publishes atomically and raises `RunInProgressError` if another
    run is active. Old files are retained because readers may still be using them. Rows keep the id
    of the run that last changed them, so compaction does not count as a data change.
    """
    with warehouse.start() as run:
        candidates = {
            table: _recent_parts(run.parts.get(table.name, ())) for table in tables
        }
        fragmented = [
            table
            for table, parts in candidates.items()
            if len(parts) >= max(min_parts, 2)
        ]
        map_parallel(
            run.spark,
            fragmented,
            lambda table: _compact_parts(run, table, candidates[table]),
        )
    return fragmented


def recluster(warehouse: Warehouse, tables: Iterable[Table]) -> None:
    """Rewrite entire tables into files that are range-partitioned by key.

    An initial load or large backfill avoids a shuffle by writing files that each span all keys, so
    every later merge has to scan them all. Run this once afterwards. Like `compact`, it publishes
    atomically, retains the old files and does not count as a data change.
    """
    with warehouse.start() as run:
        populated = [table for table in tables if run.parts.get(table.name)]
        map_parallel(
            run.spark,
            populated,
            lambda table: _compact_parts(run, table, run.parts[table.name]),
        )


def _recent_parts(parts: Sequence[Part]) -> Sequence[Part]:
    remaining_rows = sum(part.rows for part in parts)
    for index, part in enumerate(parts):
        remaining_rows -= part.rows
        if part.rows <= _LARGE_PART_RATIO * remaining_rows:
            return parts[index:]
    return ()


def _compact_parts(run: Run, table: Table, parts: Sequence[Part]) -> None:
    """Rewrite `parts` as one part, range-partitioned by key so that later merges can skip files."""
    parts_df = run.rows_of(table, parts)
    num_files = min(
        sum(part.rows for part in parts) // _ROWS_PER_FILE + 1,
        len(parts_df.inputFiles()),
    )
    net_df = _net_changes(table, parts_df) if table.key and len(parts) > 1 else parts_df
    net_df = net_df.withColumnsRenamed({"run": CHANGED_IN, "action": ACTION_COLUMN})
    run.supersede(
        table,
        parts,
        net_df.repartitionByRange(num_files, ACTION_COLUMN, *table.key or [CHANGED_IN]),
    )


def _net_changes(table: Table, parts_df: DataFrame) -> DataFrame:
    """Return the latest row per key. An upsert is an update unless no older part can hold the key."""
    latest_df = latest_per_key(
        parts_df, table.key, "run", F.expr("min_by(action, run) AS _opening")
    )
    action_expr = f"""
        CASE WHEN action = '{DELETED}' THEN action
             WHEN _opening = '{INSERTED}' THEN _opening
             ELSE '{UPDATED}' END
    """
    return latest_df.withColumn("action", F.expr(action_expr)).drop("_opening")
