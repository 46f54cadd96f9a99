"""Source audits for constraint violations, change capture gaps and late-arriving parent records."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.dates import timestamp_ntz_literal, whole_minutes
from starforge.functions.text import canonical_label, normalize_whitespace
from starforge.operators.dedup import latest_per_key
from starforge.operators.integrity import (
    FOREIGN_KEY,
    NOT_NULL,
    UNIQUE,
    ConstraintCheck,
    count_violations,
)
from starforge.operators.joins import lookup
from starforge.plans.positions import ID_TABLES, LIFECYCLES, Positions
from starforge.runtime.frames import literal_rows, union_all
from starforge.runtime.parallel import map_parallel
from starforge.runtime.scratch import Landed, land
from starforge.sources.base import Source
from starforge.sources.polled import PolledSource
from starforge.sources.tables import (
    ADDRESSES,
    CATEGORIES,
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
from starforge.timeline import PREVIOUS_RUN

# Maps each foreign key column to its parent table, in every table that has the column.
FOREIGN_KEY_PARENTS = {
    "user_id": USERS,
    "seller_id": USERS,
    "shipping_address_id": ADDRESSES,
    "category_id": CATEGORIES,
    "parent_category_id": CATEGORIES,
    "product_id": PRODUCTS,
    "order_id": ORDERS,
    "order_item_id": ORDER_ITEMS,
}

UNIQUE_COLUMN = {
    USERS: "email",
    PAYMENTS: "provider_transaction_id",
    REVIEWS: "order_item_id",
}

# Columns that must be non-null in every table that has them.
REQUIRED_COLUMNS = (
    "email",
    "status",
    "quantity",
    "unit_price",
    "subtotal",
    "current_price",
    "stock_quantity",
    "discount_applied",
    "amount",
    "refund_amount",
    "rating",
)

# Foreign keys that must resolve for a record to load.
LATE_ARRIVAL_REFERENCES = (
    (ORDERS, "user_id"),
    (ORDERS, "shipping_address_id"),
    (ORDER_ITEMS, "order_id"),
    (ORDER_ITEMS, "product_id"),
    (PAYMENTS, "order_id"),
    (SHIPMENTS, "order_id"),
    (RETURNS, "order_item_id"),
)


def integrity_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count violations per primary key, foreign key, unique and not-null constraint (0 if none)."""
    source = PolledSource(spark, source_dir)
    materialized = map_parallel(
        spark, SOURCE_TABLES, lambda table: _materialize_checked_columns(source, table)
    )
    pk_violations = literal_rows(
        spark,
        [
            ("primary_key", table.name, result.figures["surplus"])
            for table, result in materialized.items()
        ],
        "check_kind string, target string, violations bigint",
    )
    other_violations = count_violations(
        [check for table in SOURCE_TABLES for check in _build_checks(table)],
        {table.name: result.rows for table, result in materialized.items()},
        {
            table.name: materialized[table].rows.select("id")
            for table in FOREIGN_KEY_PARENTS.values()
        },
    )
    return pk_violations.unionByName(other_violations)


def capture_gap_audit(
    spark: SparkSession, source_dir: str, since: datetime = PREVIOUS_RUN
) -> DataFrame:
    """Find changes that the first run after `since` will miss.

    These are late inserts at or below the id watermark, and updates to closed records.
    """
    source = PolledSource(spark, source_dir)
    positions = Positions({})
    positions.advance_past(source.at(since), ID_TABLES)
    return union_all(
        _find_capture_gaps(source, table, since, positions.watermark(table))
        for table in ID_TABLES
    )


def early_arriving_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count on-time, early-arriving and orphaned records per foreign key, with the longest wait."""
    source = PolledSource(spark, source_dir)
    return union_all(
        _summarize_late_arrivals(source, table, column)
        for table, column in LATE_ARRIVAL_REFERENCES
    )


def _build_checks(table: SourceTable) -> list[ConstraintCheck]:
    checks = []
    for column in table.fields:
        if column in FOREIGN_KEY_PARENTS:
            checks.append(
                ConstraintCheck(
                    FOREIGN_KEY, table.name, (column,), FOREIGN_KEY_PARENTS[column].name
                )
            )
        if column in REQUIRED_COLUMNS:
            checks.append(ConstraintCheck(NOT_NULL, table.name, (column,)))
        if column == UNIQUE_COLUMN.get(table):
            checks.append(
                ConstraintCheck(UNIQUE, table.name, ("comparable",), alias=column)
            )
    return checks


def _materialize_checked_columns(source: Source, table: SourceTable) -> Landed:
    """Materialize the checked columns of a table's current rows and count their duplicates."""
    states = latest_per_key(
        source.states(table),
        [*table.key, POLLED_AT],
        POLLED_AT,
        F.expr("count(*) - 1 AS surplus"),
    )
    checked_columns = [
        name
        for name in table.fields
        if name in FOREIGN_KEY_PARENTS or name in REQUIRED_COLUMNS
    ]
    columns = [*dict.fromkeys([*table.key, *checked_columns]), "surplus"]
    if table in UNIQUE_COLUMN:
        unique_value = F.col(UNIQUE_COLUMN[table]).cast("string")
        columns.append(
            F.nullif(F.lower(normalize_whitespace(unique_value)), F.lit("")).alias(
                "comparable"
            )
        )
    current = latest_per_key(states, table.key, POLLED_AT).select(*columns)
    return land(current, surplus=F.expr("coalesce(sum(surplus), 0)"))


def _find_capture_gaps(
    source: Source, table: SourceTable, since: datetime, watermark: int | None
) -> DataFrame:
    """Find missed changes by comparing each record's state as of `since` with its latest state.

    Both states come from one aggregation, so the table is scanned only once.
    """
    within_watermark = source.states(table).filter(F.col("id") <= F.lit(watermark))
    row_struct = F.struct(*table.fields)
    seen_at = F.when(F.col(POLLED_AT) <= timestamp_ntz_literal(since), F.col(POLLED_AT))
    records = within_watermark.groupBy("id").agg(
        F.max_by(row_struct, seen_at).alias("seen"),
        F.max_by(row_struct, POLLED_AT).alias("latest"),
        F.expr(f"max({POLLED_AT}) AS {POLLED_AT}"),
    )
    if table in LIFECYCLES:
        open_label = canonical_label("seen.status", LIFECYCLES[table].open_labels)
        records = records.filter(open_label.isNull())
    return records.filter("seen IS DISTINCT FROM latest").selectExpr(
        f"'{table.name}' AS source_table",
        "id AS source_id",
        "IF(seen IS NULL, 'late_insert', 'missed_update') AS gap_type",
        POLLED_AT,
    )


def _summarize_late_arrivals(
    source: Source, table: SourceTable, column: str
) -> DataFrame:
    children = latest_per_key(
        source.states(table),
        table.key,
        POLLED_AT,
        F.expr(f"min({POLLED_AT}) AS arrived"),
    )
    parents = source.states(FOREIGN_KEY_PARENTS[column]).groupBy(
        F.expr(f"id AS {column}")
    )
    joined = lookup(
        children, parents.agg(F.expr(f"min({POLLED_AT}) AS parent_arrived")), column
    )
    return joined.withColumn(
        "wait", whole_minutes("arrived", "parent_arrived")
    ).selectExpr(
        f"'{table.name}.{column}' AS reference_name",
        "count_if(parent_arrived <= arrived) AS on_time",
        "count_if(parent_arrived > arrived) AS early",
        "count_if(parent_arrived IS NULL) AS missing",
        "max(wait) FILTER (WHERE parent_arrived > arrived) AS max_wait_minutes",
    )
