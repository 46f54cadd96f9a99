"""Star schema integrity constraints, validated before a run publishes."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.operators.history import MIN_EFFECTIVE_DATE, MAX_EFFECTIVE_DATE
from starforge.operators.integrity import (
    FOREIGN_KEY,
    NOT_NULL,
    UNIQUE,
    ConstraintCheck,
    count_violations,
)
from starforge.operators.merge import DELETED
from starforge.runtime.frames import union_all
from starforge.warehouse.schema import DIM_DATE, DIM_PRODUCT, LOADED_TABLES, STAR_TABLES
from starforge.warehouse.store import Run, Snapshot
from starforge.warehouse.table import Table


class IntegrityError(RuntimeError):
    """A run's output violates a warehouse constraint."""


def audit(snapshot: Snapshot, tables: Sequence[Table] = STAR_TABLES) -> DataFrame:
    """Count the violations of each constraint across all stored rows."""
    count_dfs = [
        _run_checks(
            snapshot, {table: snapshot.read(table) for table in tables}, _build_checks
        )
    ]
    if DIM_PRODUCT in tables:
        count_dfs.append(_count_gaps_and_overlaps(snapshot.read(DIM_PRODUCT)))
    return union_all(count_dfs)


def verify(run: Run) -> None:
    """Raise `IntegrityError` if the rows loaded by a run violate a constraint.

    Published rows were verified by their own run, and the merge matched new rows against them. Only
    their foreign keys are rechecked, and only if this run deleted from a dimension they reference.
    """
    upserts = {
        table: run.changes(table, run.published.run_id).filter(f"action != '{DELETED}'")
        for table in LOADED_TABLES
        if run.written(table)
    }
    if not upserts:
        return
    count_dfs = [_run_checks(run, upserts, _build_checks)]
    tables_with_deletes = {table for table in upserts if run.written(table).deleted}
    if child_tables := [
        table
        for table in LOADED_TABLES
        if tables_with_deletes & set(_parents(table).values())
    ]:
        count_dfs.append(
            _run_checks(
                run,
                {child: run.read(child) for child in child_tables},
                _foreign_key_checks,
            )
        )
    if DIM_PRODUCT in upserts:
        versions_df = upserts[DIM_PRODUCT]
        if run.published.row_count(DIM_PRODUCT):
            versions_df = run.read(DIM_PRODUCT).join(
                versions_df, "product_id", "left_semi"
            )
        count_dfs.append(_count_gaps_and_overlaps(versions_df))
    if violations := sorted(union_all(count_dfs).filter("violations > 0").collect()):
        raise IntegrityError(
            "; ".join(f"{kind} {name}: {count}" for kind, name, count in violations)
        )


def _run_checks(
    snapshot: Snapshot,
    table_dfs: Mapping[Table, DataFrame],
    get_checks: Callable[[Table], list[ConstraintCheck]],
) -> DataFrame:
    parents = {parent for table in table_dfs for parent in _parents(table).values()}
    return count_violations(
        [check for table in table_dfs for check in get_checks(table)],
        {table.name: df for table, df in table_dfs.items()},
        {
            parent.name: snapshot.read(parent).select(parent.surrogate)
            for parent in parents
        },
    )


def _parents(table: Table) -> dict[str, Table]:
    dimensions = {reference.key: reference.dimension for reference in table.references}
    return dimensions | dict.fromkeys(table.dates, DIM_DATE)


def _foreign_key_checks(table: Table) -> list[ConstraintCheck]:
    parents = _parents(table).items()
    return [
        ConstraintCheck(FOREIGN_KEY, table.name, (column,), parent.name)
        for column, parent in parents
    ]


def _build_checks(table: Table) -> list[ConstraintCheck]:
    unique_keys = [
        table.key,
        *((column,) for column in (table.surrogate, table.unique) if column),
    ]
    required_columns = [
        column for column in table.columns if column not in table.optional
    ]
    return [
        *(ConstraintCheck(UNIQUE, table.name, columns) for columns in unique_keys),
        *(
            ConstraintCheck(NOT_NULL, table.name, (column,))
            for column in required_columns
        ),
        *_foreign_key_checks(table),
    ]


def _count_gaps_and_overlaps(versions_df: DataFrame) -> DataFrame:
    """Count SCD2 versions with a gap or overlap, which would drop or duplicate facts in a lookup."""
    version_window = Window.partitionBy("product_id").orderBy("effective_from")
    valid_condition = f"""
        effective_from <= effective_to
        AND effective_from = coalesce(date_add(preceding_end, 1), DATE '{MIN_EFFECTIVE_DATE}')
        AND is_current = (next_start IS NULL)
        AND is_current = (effective_to = DATE '{MAX_EFFECTIVE_DATE}')
    """
    return versions_df.withColumns(
        {
            "preceding_end": F.lag("effective_to").over(version_window),
            "next_start": F.lead("effective_from").over(version_window),
        }
    ).selectExpr(
        "'history' AS check_kind",
        f"'{DIM_PRODUCT.name}' AS target",
        f"count_if(NOT ({valid_condition})) AS violations",
    )
