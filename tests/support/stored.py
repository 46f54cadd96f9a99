"""Helpers for seeding a warehouse with test records."""

from collections.abc import Mapping, Sequence

from starforge.runtime.frames import ddl, literal_rows
from starforge.warehouse.store import Snapshot, Warehouse
from starforge.warehouse.table import Table


def publish_records(
    warehouse: Warehouse, records_by_table: Mapping[Table, Sequence[dict]]
) -> Snapshot:
    """Publish the records in a single run, filling missing columns with null."""
    with warehouse.start() as run:
        for table, records in records_by_table.items():
            rows = [[record.get(name) for name in table.columns] for record in records]
            run.append(table, literal_rows(run.spark, rows, ddl(table.columns)))
    return warehouse.snapshot()
