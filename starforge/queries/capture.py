"""Change data capture (CDC) steps: what a run would extract after a previous run at `since`."""

from collections.abc import Sequence
from dataclasses import astuple
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.cleaning.catalog import (
    CATEGORY_LEVEL_COLUMNS,
    flatten_categories,
    with_category_levels,
)
from starforge.functions.dates import timestamp_ntz_literal
from starforge.operators.capture import detect_changed_rows, plan_backlog_batches
from starforge.operators.dedup import DUPLICATE_FLAG_COLUMN
from starforge.operators.ranges import land_keys
from starforge.operators.validation import record_id
from starforge.plans import extract, mirror
from starforge.plans.backfill import backfill
from starforge.plans.load import Loader
from starforge.plans.positions import (
    CART_TIME_KEY,
    ID_TABLES,
    LIFECYCLES,
    TRANSACTION_TABLES,
    Positions,
    Progress,
    backlog_by_table,
    build_product_index,
    watermark_key,
)
from starforge.runtime.frames import literal_rows, union_all
from starforge.runtime.parallel import run_parallel
from starforge.runtime.scratch import materialize
from starforge.sources.base import Source
from starforge.sources.polled import PolledSource
from starforge.sources.tables import (
    CART_ITEMS,
    CATEGORIES,
    ORDER_COUPONS,
    ORDER_ITEMS,
    ORDERS,
    POLLED_AT,
    PRODUCTS,
    USERS,
)
from starforge.timeline import PREVIOUS_RUN, REPORT_DATE, THREE_RUNS, Tick
from starforge.warehouse.schema import BACKLOG_MANIFEST, PRODUCT_INDEX
from starforge.warehouse.store import Warehouse
from starforge.warehouse.table import Table

DRAIN_BATCH_SIZE = 5000

PRODUCT_FINGERPRINTS = Table(
    "product_fingerprints", {"id": "bigint", "fingerprint": "bigint"}, key=("id",)
)
STOCK_READINGS = Table(
    "stock_readings",
    {
        "run_id": "int",
        "product_id": "bigint",
        "snapshot_date": "date",
        "seller_id": "bigint",
        "stock_quantity": "bigint",
    },
)


def source_snapshot_export(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    as_of: datetime | None = PREVIOUS_RUN,
) -> DataFrame:
    """Export a point-in-time snapshot of all twelve tables and return per-table statistics."""
    target = Warehouse.at_or_temporary(spark, target_dir)
    snapshot = mirror.export_snapshot(PolledSource(spark, source_dir, as_of), target)
    return union_all(
        snapshot.read(table).selectExpr(
            f"'{table.name}' AS source_table",
            "count(*) AS row_count",
            f"{len(table.columns)} AS column_count",
            f"max({table.key[0]}) AS max_id",
            f"max({POLLED_AT}) AS last_polled_at",
        )
        for table in mirror.EXPORTED_TABLES.values()
    )


def backlog_manifest(
    spark: SparkSession, source_dir: str, since: datetime = PREVIOUS_RUN
) -> DataFrame:
    """Write and return the number of pending records above each table's id watermark."""
    source = PolledSource(spark, source_dir)
    with Warehouse.at_or_temporary(spark).start() as run:
        positions = Positions(run.state)
        positions.advance_past(source.at(since), ID_TABLES)
        run.append(BACKLOG_MANIFEST, backlog_by_table(source, positions))
    return run.read(BACKLOG_MANIFEST).drop("run_id")


def backlog_drain(
    spark: SparkSession, source_dir: str, batch_size: int = DRAIN_BATCH_SIZE
) -> DataFrame:
    """Plan the runs needed to read each transaction table in full, at `batch_size` ids per run."""
    source = PolledSource(spark, source_dir)
    ids = union_all(
        source.states(table).selectExpr(f"'{table.name}' AS source_table", "id")
        for table in TRANSACTION_TABLES
    )
    return plan_backlog_batches(ids, "source_table", batch_size)


def watermark_advance(
    spark: SparkSession, source_dir: str, since: datetime = PREVIOUS_RUN
) -> DataFrame:
    """Return the watermarks stored by a run at `since` and by the next, truncated to seconds."""
    source = PolledSource(spark, source_dir)
    warehouse = Warehouse.at_or_temporary(spark)
    run_states = []
    for as_of in (since, None):
        with warehouse.start() as run:
            Positions(run.state).advance_past(
                source.at(as_of), (*ID_TABLES, CART_ITEMS)
            )
        state = warehouse.snapshot().state
        run_states.append(
            {key: value.partition(".")[0] for key, value in state.items()}
        )
    keys = [*map(watermark_key, ID_TABLES), CART_TIME_KEY]
    rows = [(key, *(state.get(key) for state in run_states)) for key in keys]
    return literal_rows(
        spark, rows, "state_key string, old_value string, new_value string"
    )


def id_watermark_scan(
    spark: SparkSession, source_dir: str, since: datetime = PREVIOUS_RUN
) -> DataFrame:
    """Return the current state of users above the id watermark, excluding password hashes."""
    source = PolledSource(spark, source_dir)
    positions = Positions({})
    positions.advance_past(source.at(since), [USERS])
    return extract.read_new_and_open(source, USERS, positions.watermark(USERS)).drop(
        DUPLICATE_FLAG_COLUMN
    )


def open_record_ids(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the facts that have a status and return the open record ids the next run must reread."""
    facts = [lifecycle.fact for lifecycle in LIFECYCLES.values()]
    warehouse = Warehouse.at_or_temporary(spark, warehouse_dir)
    snapshot = backfill(PolledSource(spark, source_dir), warehouse, facts)
    return union_all(
        lifecycle.open_in_warehouse(snapshot).selectExpr(
            f"'{table.name}' AS source_table", "id AS source_id"
        )
        for table, lifecycle in LIFECYCLES.items()
    ).distinct()


def new_plus_open_scan(
    spark: SparkSession, source_dir: str, since: datetime = PREVIOUS_RUN
) -> DataFrame:
    """Return the current state of orders that are new or were still open at `since`."""
    source = PolledSource(spark, source_dir)
    progress = Progress.after_reading(source.at(since), [ORDERS])
    watermark = Positions(progress.state).watermark(ORDERS)
    return extract.read_new_and_open(
        source, ORDERS, watermark, progress.open_ids(ORDERS)
    ).drop(DUPLICATE_FLAG_COLUMN)


def child_rows_fetch(
    spark: SparkSession, source_dir: str, since: datetime = PREVIOUS_RUN
) -> DataFrame:
    """Fetch the current order lines of new and open orders by order id."""
    order_ids = land_keys(new_plus_open_scan(spark, source_dir, since).select("id"))
    order_lines = extract.read_child_rows(
        PolledSource(spark, source_dir), ORDER_ITEMS, "order_id", order_ids
    )
    return order_lines.drop(DUPLICATE_FLAG_COLUMN)


def lookback_scan(
    spark: SparkSession, source_dir: str, since: datetime = PREVIOUS_RUN
) -> DataFrame:
    """Read cart items with a five-minute lookback; `in_overlap` flags rows up to the watermark."""
    source = PolledSource(spark, source_dir)
    positions = Positions({})
    positions.advance_past(source.at(since), [CART_ITEMS])
    watermark = positions.cart_time()
    in_overlap = (
        F.lit(False)
        if watermark is None
        else F.col("added_at") <= timestamp_ntz_literal(watermark)
    )
    return extract.read_recent_cart_items(
        source, watermark, extract.ExtractSettings().lookback
    ).select(
        "cart_id", "product_id", "quantity", "added_at", in_overlap.alias("in_overlap")
    )


def extract_batch(
    spark: SparkSession,
    source_dir: str,
    since: datetime = PREVIOUS_RUN,
    batch_dir: str | None = None,
) -> DataFrame:
    """Extract an incremental batch to `batch_dir` and list each record's selection reason."""
    source = PolledSource(spark, source_dir)
    return list_next_batch(source, Progress.after_reading(source.at(since)), batch_dir)


def list_next_batch(
    source: Source,
    progress: Progress,
    batch_dir: str | None = None,
    run_date: date = REPORT_DATE,
) -> DataFrame:
    """Extract the batch after `progress` from any source and list why each record was selected."""
    with source.snapshot() as snapshot:
        batch = extract.Extraction(
            snapshot, progress, run_date, folder=batch_dir
        ).select()
    cause_exprs = {
        ORDER_ITEMS: "'child'",
        ORDER_COUPONS: "'child'",
        PRODUCTS: "'changed'",
        CART_ITEMS: "'recent'",
    }
    for table in ID_TABLES:
        watermark = Positions(progress.state).watermark(table)
        cause_exprs[table] = (
            "'new'" if watermark is None else f"IF(id > {watermark}, 'new', 'open')"
        )
    return union_all(
        batch.selected[table].rows.selectExpr(
            f"'{table.name}' AS source_table",
            f"{record_id(table.key)} AS source_id",
            f"{cause_expr} AS cause",
        )
        for table, cause_expr in cause_exprs.items()
    )


def missing_parent_fetch(
    spark: SparkSession, source_dir: str, since: datetime = PREVIOUS_RUN
) -> DataFrame:
    """Fetch the parent records missing from an incremental batch and report which were found."""
    with PolledSource(spark, source_dir).snapshot() as source:
        progress = Progress.after_reading(source.at(since))
        batch = extract.Extraction(source, progress, REPORT_DATE).select_with_parents()
    return union_all(
        missing_keys.rows.join(
            batch.parents(table), F.expr("key = id"), "left"
        ).selectExpr(
            f"'{table.name}' AS parent_table",
            "key AS parent_id",
            "id IS NOT NULL AS found",
        )
        for table, missing_keys in batch.missing_parents.items()
    )


def table_checksum(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute order-independent checksums of categories, products and product tags."""
    return mirror.catalog_checksums(PolledSource(spark, source_dir))


def checksum_gated_reload(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    as_of_times: Sequence[datetime | None] = (
        *(tick.as_of for tick in THREE_RUNS),
        None,
    ),
) -> DataFrame:
    """At each timestamp, reload catalog tables whose checksum changed, and report every check."""
    target = Warehouse.at_or_temporary(spark, target_dir)
    checks = [
        (check_no, *astuple(check))
        for check_no, as_of in enumerate(as_of_times, 1)
        for check in mirror.reload_changed(
            PolledSource(spark, source_dir, as_of), target
        )
    ]
    schema_ddl = "check_no int, table_name string, digest string, reloaded boolean, rows_read bigint"
    return literal_rows(spark, checks, schema_ddl)


def row_fingerprint_diff(
    spark: SparkSession, source_dir: str, since: datetime = PREVIOUS_RUN
) -> DataFrame:
    """Detect new and changed products by row fingerprint, and upsert the new fingerprints."""
    source = PolledSource(spark, source_dir)
    warehouse = Warehouse.at_or_temporary(spark)
    columns = list(PRODUCT_FINGERPRINTS.columns)
    with warehouse.start() as run:
        run.append(
            PRODUCT_FINGERPRINTS, build_product_index(source.at(since)).select(*columns)
        )
    with warehouse.start() as run:
        index = build_product_index(source).select(
            *columns, "current_price", "stock_quantity"
        )
        changes = materialize(
            detect_changed_rows(index, run.read(PRODUCT_FINGERPRINTS))
        )
        Loader(run).upsert_rows(PRODUCT_FINGERPRINTS, changes)
    return changes.selectExpr(
        "id AS product_id", "change_type", "current_price", "stock_quantity"
    )


def change_cascade(
    spark: SparkSession, source_dir: str, since: datetime = PREVIOUS_RUN
) -> DataFrame:
    """List products to reprocess (all if the category tree changed) and flag level changes."""
    source = PolledSource(spark, source_dir)
    progress = Progress.after_reading(source.at(since), [CATEGORIES])
    positions = Positions(dict(progress.state))
    scan, old_tree, new_tree = run_parallel(
        spark,
        partial(
            extract.scan_catalog, source, positions, progress.products, REPORT_DATE
        ),
        partial(flatten_categories, source.at(since).current(CATEGORIES)),
        partial(flatten_categories, source.current(CATEGORIES)),
    )
    levels_expr = f"struct({', '.join(CATEGORY_LEVEL_COLUMNS)})"
    previous_products = with_category_levels(progress.products, old_tree).selectExpr(
        "id", "fingerprint AS fingerprint_before", f"{levels_expr} AS levels_before"
    )
    cause_expr = """
        CASE WHEN fingerprint_before IS NULL THEN 'new'
             WHEN fingerprint_before != fingerprint THEN 'changed'
             ELSE 'category' END AS cause
    """
    levels_changed_expr = (
        f"coalesce({levels_expr} != levels_before, false) AS levels_changed"
    )
    current_products = with_category_levels(scan.changed.rows, new_tree)
    return current_products.join(previous_products, "id", "left").selectExpr(
        "id AS product_id", cause_expr, levels_changed_expr
    )


def daily_snapshot_scan(
    spark: SparkSession, source_dir: str, ticks: Sequence[Tick] = THREE_RUNS
) -> DataFrame:
    """Read stock levels per run: all products on a day's first run, then only changed products."""
    warehouse = Warehouse.at_or_temporary(spark)
    for as_of, run_date in ticks:
        with warehouse.start() as run:
            source = PolledSource(spark, source_dir, as_of)
            stored_index = run.read(PRODUCT_INDEX)
            scan = extract.scan_catalog(
                source, Positions(run.state), stored_index, run_date
            )
            stock_levels = scan.stock.rows.withColumns(
                {"product_id": F.col("id"), "snapshot_date": F.lit(run_date)}
            )
            run_parallel(
                spark,
                partial(run.append, STOCK_READINGS, stock_levels),
                partial(Loader(run).index_products, scan.unsaved),
            )
    return warehouse.read(STOCK_READINGS).withColumnRenamed("run_id", "run_no")
