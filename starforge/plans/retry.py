"""Reprocess quarantined orphan records once their late-arriving parents are available."""

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.operators.dedup import DUPLICATE_FLAG_COLUMN, latest_per_key
from starforge.operators.ranges import land_keys
from starforge.plans.extract import read_child_rows
from starforge.plans.load import LOADED, Loader, build_record_outcomes
from starforge.plans.transform import SelectedRecordsTransform, main_input
from starforge.runtime.frames import union_all
from starforge.runtime.parallel import map_parallel, run_parallel
from starforge.runtime.scratch import Landed, land, materialize, scratch_scope
from starforge.runtime.session import tune_for_input_size
from starforge.sources.base import Source
from starforge.sources.tables import (
    ADDRESSES,
    CATEGORIES,
    ORDER_COUPONS,
    ORDER_ITEMS,
    ORDERS,
    POLLED_AT,
    PRODUCTS,
    USERS,
    SourceTable,
)
from starforge.warehouse import schema
from starforge.warehouse.constraints import verify
from starforge.warehouse.store import Run, Snapshot, Warehouse
from starforge.warehouse.table import Table

# Validation rules that can fail because a referenced record is missing.
_RETRYABLE_RULES = ("orphan", "orphan_or_amount", schema.ORPHAN_KEY)


def retry_quarantined(source: Source, warehouse: Warehouse, run_date: date) -> Snapshot:
    """Reprocess all pending orphan records in a single run.

    Other lines of the same orders are reloaded so that discounts are reallocated, and missing
    dimension members are loaded first. Watermarks and cursors are unchanged. Each record's outcome
    is logged in `retried_records`; records that fail again are quarantined again.
    """
    with (
        warehouse.start() as run,
        scratch_scope(run.spark),
        tune_for_input_size(run.spark, source.total_bytes()),
    ):
        pending_df = materialize(_find_pending_orphans(run))
        with source.snapshot() as source_snapshot:
            transform = _prepare_retry_batch(source_snapshot, run, pending_df, run_date)
        loader = Loader(run)
        merge_product_versions = partial(loader.merge_versions, run_date=run_date)
        loader.load_dimensions(transform, schema.DIMENSIONS, merge_product_versions)
        parents = loader.keyed_parents(transform)

        def load_fact(fact: Table) -> DataFrame:
            validated_df = materialize(
                loader.judge(fact, transform.clean(fact, parents))
            )
            loader.upsert_rows(fact, validated_df)
            return build_record_outcomes(fact, validated_df)

        outcomes_df = union_all(
            map_parallel(run.spark, schema.TRANSACTION_FACTS, load_fact).values()
        )
        log_df = outcomes_df.join(pending_df, ["source_table", "source_id"], "left")
        run_parallel(
            run.spark,
            partial(
                run.append, schema.RETRIED_RECORDS, log_df.fillna({"cause": "sibling"})
            ),
            partial(verify, run),
            loader.write_logs,
        )
    return run


def _find_pending_orphans(snapshot: Snapshot) -> DataFrame:
    """Return records rejected as orphans that no retry has loaded since."""
    key_cols = ["source_table", "source_id"]
    rejected_df = snapshot.read(schema.REJECTED_ROWS).filter(
        F.col("rule_name").isin(*_RETRYABLE_RULES)
    )
    resolved_df = snapshot.read(schema.RETRIED_RECORDS).filter(
        F.col("outcome") == LOADED
    )
    events_df = rejected_df.selectExpr(*key_cols, "run_id", "true AS waits").union(
        resolved_df.selectExpr(*key_cols, "run_id", "false")
    )
    latest_df = latest_per_key(events_df, key_cols, "run_id")
    return latest_df.filter("waits").selectExpr(*key_cols, "'quarantined' AS cause")


def _prepare_retry_batch(
    source: Source, run: Run, pending_df: DataFrame, run_date: date
) -> SelectedRecordsTransform:
    """Stage pending records with their sibling lines, parents and missing dimension members."""
    spark = source.spark
    inputs = map_parallel(
        spark,
        schema.TRANSACTION_FACTS,
        lambda fact: _fetch(source, main_input(fact), pending_df),
    )
    order_ids = land_keys(inputs[schema.FACT_SALES].rows.select("order_id"))
    inputs[schema.FACT_SALES], coupons_df, returned_lines_df = run_parallel(
        spark,
        lambda: land(
            read_child_rows(source, ORDER_ITEMS, "order_id", order_ids).drop(
                DUPLICATE_FLAG_COLUMN
            )
        ),
        lambda: materialize(
            read_child_rows(source, ORDER_COUPONS, "order_id", order_ids)
        ),
        lambda: _parents(
            source, ORDER_ITEMS, "order_item_id", inputs[schema.FACT_RETURN].rows
        ),
    )
    child_dfs = [returned_lines_df, *(landed.rows for landed in inputs.values())]
    orders_df, products_df, categories_df = run_parallel(
        spark,
        lambda: _parents(source, ORDERS, "order_id", *child_dfs),
        lambda: _parents(source, PRODUCTS, "product_id", *child_dfs),
        lambda: materialize(source.current(CATEGORIES)),
    )
    related = {
        ORDERS: orders_df,
        PRODUCTS: products_df,
        CATEGORIES: categories_df,
        ORDER_ITEMS: returned_lines_df,
        ORDER_COUPONS: coupons_df,
        USERS: _parents(source, USERS, "seller_id", products_df),
    }
    missing_members = _fetch_missing_members(source, run, inputs, related)
    carriers = {schema.DIM_CARRIER: inputs[schema.FACT_SHIPMENT]}
    return SelectedRecordsTransform(
        inputs | missing_members | carriers, related, run_date
    )


def _fetch_missing_members(
    source: Source,
    run: Run,
    inputs: Mapping[Table, Landed],
    related: Mapping[SourceTable, DataFrame],
) -> dict[Table, Landed]:
    """Fetch source records for referenced members that are missing from each dimension."""
    orders_df = related[ORDERS]
    products_df = related[PRODUCTS]
    user_ids_df = _select_referenced_keys(
        "user_id", orders_df, *(landed.rows for landed in inputs.values())
    )
    redemptions_df = inputs[schema.FACT_ORDER_COUPON].rows
    required_members = {
        schema.DIM_CUSTOMER: (source.fetch(USERS, user_ids_df), "id"),
        schema.DIM_GEOGRAPHY: (
            source.fetch(ADDRESSES, orders_df.select("shipping_address_id")),
            "id",
        ),
        schema.DIM_COUPON: (
            source.coupons().join(redemptions_df, "coupon_id", "left_semi"),
            "coupon_id",
        ),
        schema.DIM_SELLER: (products_df, "seller_id"),
        schema.DIM_PRODUCT: (products_df, "id"),
    }

    def stage_missing(dimension: Table) -> Landed:
        df, key = required_members[dimension]
        existing_df = run.read(dimension).selectExpr(f"{dimension.key[0]} AS {key}")
        return land(
            df.join(
                existing_df.join(df.select(key), key, "left_semi"), key, "left_anti"
            )
        )

    return map_parallel(source.spark, required_members, stage_missing)


def _fetch(source: Source, table: SourceTable, pending_df: DataFrame) -> Landed:
    """Fetch the latest rows for a table's pending records, parsing keys from `source_id`."""
    pattern = "-".join(["(-?[0-9]+)"] * len(table.key))
    key_cols = [
        F.regexp_extract("source_id", f"^{pattern}$", group_index)
        .try_cast("bigint")
        .alias(name)
        for group_index, name in enumerate(table.key, 1)
    ]
    keys_df = pending_df.filter(F.col("source_table") == table.name).select(key_cols)
    states_df = source.states_with(
        table, table.key[0], land_keys(keys_df.select(table.key[0]))
    )
    matched_df = states_df.drop(*table.unused).join(
        keys_df, list(table.key), "left_semi"
    )
    return land(latest_per_key(matched_df, table.key, POLLED_AT))


def _parents(
    source: Source, table: SourceTable, foreign_key: str, *dfs: DataFrame
) -> DataFrame:
    return materialize(source.fetch(table, _select_referenced_keys(foreign_key, *dfs)))


def _select_referenced_keys(foreign_key: str, *dfs: DataFrame) -> DataFrame:
    return union_all(df.select(foreign_key) for df in dfs if foreign_key in df.columns)
