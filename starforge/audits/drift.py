"""Detect drift between an incrementally refreshed warehouse and its source.

Change data capture without a change log misses some changes by design. This audit measures their
impact on the fact tables, which indicates when a backfill is needed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions.money import MONEY_TOTAL_TYPE
from starforge.operators.validation import record_id
from starforge.plans.star import Star
from starforge.reports.ledger import ledger_inputs, ledger_values, natural_key
from starforge.runtime.frames import union_all
from starforge.runtime.parallel import map_parallel
from starforge.runtime.scratch import materialize
from starforge.warehouse.schema import TRANSACTION_FACTS
from starforge.warehouse.table import Table

_SIDES = ("stored", "expected")
# Product versions are excluded: a refresh dates them by run, while a full load dates them by poll.
_COMPARED_COLUMN_TYPES = {
    "date_key": "int",
    "status": "string",
    "measure": MONEY_TOTAL_TYPE,
}


def detect_drift(stored: Star, expected: Star) -> DataFrame:
    """Return the fact rows that differ, with their stored and expected date, status and measure.

    Each row is classified as `missing` (not stored), `stale` (values differ) or `unsupported`
    (stored, but its source record would no longer load). Facts are compared eagerly, in parallel.
    """
    fact_columns = {fact: ledger_inputs(fact) for fact in TRANSACTION_FACTS}
    diffs = list(
        map(
            _diff_fact_rows,
            fact_columns,
            stored.facts(fact_columns),
            expected.facts(fact_columns),
        )
    )
    return union_all(map_parallel(diffs[0].sparkSession, diffs, materialize).values())


def _diff_fact_rows(fact: Table, stored: DataFrame, expected: DataFrame) -> DataFrame:
    """Diff rows by joining on the numeric natural key, building string ids only for mismatches."""
    key_columns = natural_key(fact)
    values_sql = ", ".join(ledger_values(fact))
    left, right = (
        df.selectExpr(
            *(f"{name} AS {side}_{name}" for name in key_columns),
            f"({values_sql}) AS {side}",
        )
        for side, df in zip(_SIDES, (stored, expected))
    )
    join_condition = " AND ".join(
        f"stored_{name} <=> expected_{name}" for name in key_columns
    )
    coalesced_keys = [
        f"coalesce(stored_{name}, expected_{name})" for name in key_columns
    ]
    drift_sql = """
        CASE WHEN stored IS NULL THEN 'missing'
             WHEN expected IS NULL THEN 'unsupported'
             ELSE 'stale' END AS drift
    """
    value_exprs = [
        f"CAST({side}.{name} AS {data_type}) AS {side}_{name}"
        for side in _SIDES
        for name, data_type in _COMPARED_COLUMN_TYPES.items()
    ]
    mismatches = left.join(right, F.expr(join_condition), "full").filter(
        "stored IS DISTINCT FROM expected"
    )
    return mismatches.selectExpr(
        f"'{fact.name}' AS fact_table",
        f"{record_id(coalesced_keys)} AS record_id",
        drift_sql,
        *value_exprs,
    )
