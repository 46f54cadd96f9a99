"""Ordered data quality rules and quarantine for invalid rows.

Validation annotates every row with its result instead of dropping any, so one pass over the data
yields the valid rows, the rejected rows and their counts.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.functions.text import sql_text

RULE = "_rule"
REASON = "_reason"
VALIDATION_COLUMNS = (RULE, REASON)


@dataclass(frozen=True)
class Rule:
    """A named row-level validation rule.

    `fails` is a SQL condition. A row passes if it evaluates to null, so required values need an
    explicit IS NULL. `reason` is the rejection message, with one %s per SQL expression in `details`.
    """

    name: str
    fails: str
    reason: str
    details: Sequence[str] = ()


def apply_rules(df: DataFrame, rules: Sequence[Rule] = ()) -> DataFrame:
    """Mark each row with the first rule it fails, preserving failures from earlier validation."""
    cases = [(rule.fails, sql_text(rule.name), _reason_sql(rule)) for rule in rules]
    if RULE in df.columns:
        cases.insert(0, (f"{RULE} IS NOT NULL", RULE, REASON))
    if not cases:
        return df.withColumns(
            dict.fromkeys(VALIDATION_COLUMNS, F.expr("CAST(NULL AS string)"))
        )
    name_cases = " ".join(
        f"WHEN {condition} THEN {name}" for condition, name, _ in cases
    )
    reason_cases = " ".join(
        f"WHEN {condition} THEN {reason}" for condition, _, reason in cases
    )
    return df.withColumns(
        {
            RULE: F.expr(f"CASE {name_cases} END"),
            REASON: F.expr(f"CASE {reason_cases} END"),
        }
    )


def valid_rows(validated_df: DataFrame) -> DataFrame:
    """Return the rows that passed every rule."""
    return validated_df.filter(f"{RULE} IS NULL").drop(*VALIDATION_COLUMNS)


def invalid_rows(validated_df: DataFrame) -> DataFrame:
    """Return the rows that failed a rule, including their validation columns."""
    return validated_df.filter(f"{RULE} IS NOT NULL")


def build_reject_log(
    validated_df: DataFrame, source_table: str, source_id: str
) -> DataFrame:
    """Build reject log entries for invalid rows. `source_id` is a SQL expression for the record ID."""
    return invalid_rows(validated_df).selectExpr(
        f"{sql_text(source_table)} AS source_table",
        f"CAST({source_id} AS string) AS source_id",
        f"{RULE} AS rule_name",
        f"{REASON} AS reason",
    )


def record_id(key: Sequence[str]) -> str:
    """Return SQL that formats a record's key as a string, joining composite key parts with '-'."""
    return f"concat_ws('-', {', '.join(f'CAST({name} AS string)' for name in key)})"


def _reason_sql(rule: Rule) -> str:
    if not rule.details:
        return sql_text(rule.reason)
    format_args = ", ".join(f"CAST({detail} AS string)" for detail in rule.details)
    return f"format_string({sql_text(rule.reason)}, {format_args})"
