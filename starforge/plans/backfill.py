"""Backfill warehouse tables from the source's full polled history."""

from collections.abc import Iterable
from functools import partial

from starforge.plans.extract import scan_catalog, scan_coupons
from starforge.plans.load import Loader
from starforge.plans.positions import ID_TABLES, Positions
from starforge.plans.transform import INPUTS, HistoryTransform
from starforge.runtime.parallel import map_parallel, run_parallel
from starforge.runtime.scratch import scratch_scope
from starforge.runtime.session import tune_for_input_size
from starforge.sources.base import Source
from starforge.sources.tables import CART_ITEMS
from starforge.warehouse.constraints import verify
from starforge.warehouse.schema import (
    COUPON_INDEX,
    DIM_DATE,
    DIM_PRODUCT,
    DIMENSIONS,
    PRODUCT_INDEX,
    STAR_TABLES,
)
from starforge.warehouse.store import Run, Snapshot, Warehouse
from starforge.warehouse.table import Table


def backfill(
    source: Source, warehouse: Warehouse, tables: Iterable[Table] = STAR_TABLES
) -> Snapshot:
    """Load `tables` and the dimensions they reference, and return the published snapshot.

    Unlike a refresh, this reads every record, rebuilds product versions from each change's poll
    time (using the current category hierarchy), and fills in inventory for every day. It therefore
    also recovers changes that incremental capture missed. Rows that are already correct are left
    unchanged, and surrogate keys never change.

    The backfill is a single run that also repoints existing facts to the rebuilt product versions.
    Backfilling all tables saves the watermarks, so the next refresh resumes from them.
    """
    target_tables = _with_dimensions(tables)
    if DIM_PRODUCT in target_tables and not source.keeps_history:
        raise ValueError(
            "a source without old states would erase the stored product versions"
        )
    facts = [table for table in target_tables if table not in DIMENSIONS]
    source_tables = list(
        {
            source_table
            for table in target_tables
            for source_table in INPUTS.get(table, ())
        }
    )
    with (
        source.snapshot(source_tables) as source_snapshot,
        warehouse.start() as run,
        scratch_scope(run.spark),
        tune_for_input_size(run.spark, source.total_bytes()),
    ):
        transform = HistoryTransform(source_snapshot)
        loader = Loader(run)
        transform.expect(facts)
        loader.load_dimensions(
            transform, [table for table in target_tables if table in DIMENSIONS]
        )
        clean_fact = partial(transform.clean, parents=loader.keyed_parents(transform))
        map_parallel(
            run.spark, facts, lambda fact: loader.rebuild_fact(fact, clean_fact(fact))
        )
        loader.repoint_facts(done=facts)
        final_tasks = [partial(verify, run), loader.write_logs]
        if len(target_tables) == len(STAR_TABLES):
            final_tasks.append(partial(_save_watermarks, source_snapshot, run))
        run_parallel(run.spark, *final_tasks)
    return run


def _save_watermarks(source: Source, run: Run) -> None:
    watermarks = Positions(run.state)
    loader = Loader(run)
    catalog, coupons, _ = run_parallel(
        run.spark,
        partial(scan_catalog, source, watermarks, run.read(PRODUCT_INDEX), None),
        partial(scan_coupons, source, watermarks, run.read(COUPON_INDEX)),
        partial(watermarks.advance_past, source, (*ID_TABLES, CART_ITEMS)),
    )
    loader.index_products(catalog.unsaved)
    loader.index_coupons(coupons.unsaved)


def _with_dimensions(tables: Iterable[Table]) -> list[Table]:
    required_tables = set()
    for table in tables:
        required_tables.update(
            [table, *(reference.dimension for reference in table.references)]
        )
        if table.dates:
            required_tables.add(DIM_DATE)
    return [table for table in STAR_TABLES if table in required_tables]
