"""Merge validated rows into the warehouse.

Each table is loaded by one Spark job that cleans rows, resolves keys, compares against the stored
rows, collects counts, and writes both changes and rejects.
"""

import logging
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date
from time import perf_counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.cleaning.catalog import explode_spans_by_day
from starforge.functions.dates import date_of_key
from starforge.functions.text import fold_case_and_accents
from starforge.operators import merge
from starforge.operators.dedup import latest_per_key, reject_unique_conflicts
from starforge.operators.history import merge_snapshot, build_scd2_versions
from starforge.operators.joins import lookup
from starforge.operators.ranges import in_ranges, occupied_ranges
from starforge.operators.validation import (
    REASON,
    RULE,
    VALIDATION_COLUMNS,
    invalid_rows,
    valid_rows,
    record_id,
)
from starforge.plans.metrics import (
    Metric,
    metrics_frame,
    table_metrics,
    metric_count_exprs,
)
from starforge.plans.transform import (
    PARENT_REFERENCES,
    ParentLookups,
    Transform,
    main_input,
)
from starforge.runtime.frames import union_all
from starforge.runtime.parallel import map_parallel, run_parallel
from starforge.runtime.scratch import Landed, land, materialize
from starforge.sources.tables import POLLED_AT
from starforge.warehouse import schema
from starforge.warehouse.fixed import build_static_dimension
from starforge.warehouse.keys import attach_keys, resolve_keys
from starforge.warehouse.schema import DIM_CARRIER, DIM_PRODUCT
from starforge.warehouse.store import Run
from starforge.warehouse.table import Reference, Table

LOADED = "loaded"

_TRACKED = list(schema.TRACKED_PRODUCT_COLUMNS)

log = logging.getLogger(__name__)


class Loader:
    """Loads tables within one run and collects their metrics."""

    def __init__(self, run: Run, metrics: Iterable[Metric] = ()):
        self.run = run
        self.metrics = list(metrics)

    def load_dimensions(
        self,
        transform: Transform,
        dimensions: Iterable[Table],
        version_products: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Load dimensions in parallel. By default, product versions are rebuilt from history."""

        def load_dimension(table: Table) -> None:
            if table in schema.STATIC_DIMENSIONS:
                self.seed(table)
            elif not transform.has_input(table):
                self._measure(table, Counter(), 0.0)
            elif table is DIM_PRODUCT:
                (version_products or self.rebuild_versions)(transform.clean(table))
            elif table is DIM_CARRIER:
                self.add_carriers(transform.clean(table))
            else:
                self.overwrite_members(table, transform.clean(table))

        map_parallel(self.run.spark, dimensions, load_dimension)

    def load_facts(self, transform: Transform, facts: Iterable[Table]) -> None:
        """Load fact or bridge tables in parallel. Their dimensions must already be loaded."""
        parents = self.keyed_parents(transform)

        def load_fact(table: Table) -> None:
            if transform.has_input(table):
                self.upsert_fact(table, transform.clean(table, parents))
            else:
                self._measure(table, Counter(), 0.0)

        map_parallel(self.run.spark, facts, load_fact)

    def keyed_parents(self, transform: Transform) -> ParentLookups:
        """Return order and product lookups, each resolved and materialized once for all facts."""
        return ParentLookups(
            transform, lambda rows: materialize(self.with_parent_keys(rows))
        )

    def with_parent_keys(self, rows: DataFrame) -> DataFrame:
        """Resolve the customer and geography keys of orders, or the seller key of products.

        An order's surrogate keys replace its natural keys, which child facts do not need.
        """
        resolved = attach_keys(rows, PARENT_REFERENCES, self._members)
        return resolved.drop(schema.CUSTOMER.natural, schema.GEOGRAPHY.natural)

    def seed(self, table: Table) -> None:
        """Populate a static dimension (calendar or labels) if it is empty."""
        if not self.run.row_count(table):
            members = build_static_dimension(self.run.spark, table)
            self._store(
                table, members.withColumn(merge.ACTION_COLUMN, F.lit(merge.INSERTED))
            )

    def overwrite_members(self, table: Table, validated: DataFrame) -> None:
        """Upsert dimension members as SCD Type 1, preserving existing surrogate keys."""
        stored = self._stored_under(table, validated)
        changes = merge.upsert(
            validated, stored, table.key, _values(table), [table.surrogate]
        )
        self._store(table, self._numbered(table, changes))

    def add_carriers(self, carriers: DataFrame) -> None:
        """Insert carriers that are not yet stored, ignoring case and accents in their names."""
        normalized_name = fold_case_and_accents("carrier_name").alias("folded")
        stored = self.run.read(DIM_CARRIER).select(normalized_name)
        changes = merge.insert_if_absent(carriers, stored, ["folded"])
        self._store(DIM_CARRIER, self._numbered(DIM_CARRIER, changes))

    def merge_versions(self, validated: DataFrame, run_date: date) -> None:
        """Merge a snapshot as SCD Type 2, closing and opening versions of changed products."""
        stored = self._stored_under(DIM_PRODUCT, validated)
        changes = merge_snapshot(
            validated, stored, "product_id", "product_key", _TRACKED, run_date
        )
        is_closed_version = "NOT is_current"
        self._store(
            DIM_PRODUCT, self._numbered(DIM_PRODUCT, changes), is_closed_version
        )

    def rebuild_versions(self, validated_states: DataFrame) -> None:
        """Rebuild the SCD Type 2 versions of the given products from their full history.

        A version keeps its surrogate key as long as its start date is unchanged.
        """
        states = valid_rows(validated_states)
        stored = self.run.read(DIM_PRODUCT).join(
            states.select("product_id").distinct(), "product_id", "left_semi"
        )
        versions = build_scd2_versions(states, "product_id", POLLED_AT, _TRACKED)
        changes = merge.synchronize(
            versions,
            stored,
            DIM_PRODUCT.key,
            _values(DIM_PRODUCT),
            [DIM_PRODUCT.surrogate],
        )
        keyed_changes = self._numbered(DIM_PRODUCT, changes)
        self._store(DIM_PRODUCT, _with_rejects(keyed_changes, validated_states))

    def repoint_facts(self, done: Iterable[Table] = ()) -> None:
        """After `rebuild_versions`, remap stored facts to the product version valid on their date.

        Tag links of deleted versions are also deleted. `done` lists the tables that
        `rebuild_fact` has already processed.
        """

        def remap_product_keys(table: Table) -> None:
            if (affected_rows := self._strays(table)) is None:
                return
            if table.dates:
                self.upsert_rows(table, affected_rows)
            else:
                self.run.write(
                    table,
                    affected_rows.withColumn(merge.ACTION_COLUMN, F.lit(merge.DELETED)),
                )

        map_parallel(
            self.run.spark, set(schema.STAR_TABLES) - set(done), remap_product_keys
        )

    def rebuild_fact(self, table: Table, validated: DataFrame) -> None:
        """After `rebuild_versions`, reload a fact or bridge table from the full source.

        The bridge is synchronized to exactly the valid links. Fact rows are never deleted; those
        that are not reloaded are remapped to the product version valid on their date.
        """
        resolved = self._verdicts(table, validated)
        stored = self.run.read(table)
        if not table.dates and self.run.row_count(table):
            resolved = materialize(resolved)
            link_changes = merge.synchronize(
                valid_rows(resolved), stored, table.key, compared=()
            )
            changes = _with_rejects(link_changes, resolved)
        else:
            unmatched = []
            if (affected_rows := self._strays(table)) is not None:
                resolved = materialize(resolved)
                unmatched.append(
                    _find_unmatched_rows(affected_rows, valid_rows(resolved), table)
                )
            rows = union_all([_explode_stock_spans(resolved), *unmatched])
            changes = merge.upsert(rows, stored, table.key, _values(table))
        self._store(table, changes)

    def resolve(self, table: Table, validated: DataFrame) -> DataFrame:
        """Look up surrogate keys for fact rows, rejecting rows with orphan keys."""
        return resolve_keys(table, validated, self._members)

    def judge(self, table: Table, validated: DataFrame) -> DataFrame:
        """Return fact rows with their surrogate keys and final validation results."""
        return _explode_stock_spans(self._verdicts(table, validated))

    def upsert_fact(self, table: Table, validated: DataFrame) -> None:
        """Resolve a fact's surrogate keys and upsert its new or changed rows."""
        resolved = self.judge(table, validated)
        key_source = (
            resolved
            if table.unique or table.key[0] not in validated.columns
            else validated
        )
        stored = self._stored_under(table, key_source)
        self._store(table, merge.upsert(resolved, stored, table.key, _values(table)))

    def upsert_latest(self, table: Table, validated_states: DataFrame) -> None:
        """Upsert the latest valid state per key, unless a newer one is already stored."""
        keyed = self.resolve(table, validated_states)
        natural_keys = [ref.natural for ref in table.references if ref.key in table.key]
        resolved = materialize(
            keyed.select(
                *dict.fromkeys([*table.columns, *natural_keys]), *VALIDATION_COLUMNS
            )
        )
        latest = latest_per_key(
            valid_rows(resolved).select(*table.columns), table.key, POLLED_AT
        )
        stored = self.stored_like(table, resolved)
        changes = merge.upsert_newer(latest, stored, table.key, POLLED_AT)
        self._store(table, _with_rejects(changes, resolved))

    def upsert_newer(self, table: Table, validated: DataFrame) -> None:
        """Like `upsert_latest`, for one state per key. Skips materialization and deduplication."""
        stored = self.stored_like(table, validated)
        changes = merge.upsert_newer(
            self.resolve(table, validated), stored, table.key, POLLED_AT
        )
        self._store(table, changes)

    def upsert_rows(self, table: Table, rows: DataFrame) -> None:
        """Upsert new or changed rows that need no key resolution."""
        stored = self.stored_like(table, rows)
        self._store(table, merge.upsert(rows, stored, table.key, _values(table)))

    def index_products(self, entries: Landed) -> None:
        """Upsert product index entries. A new poll time alone counts as an update."""
        if entries.count:
            table = schema.PRODUCT_INDEX
            stored = self.stored_like(table, entries.rows)
            compare_columns = [*_values(table), POLLED_AT]
            self.run.write(
                table, merge.upsert(entries.rows, stored, table.key, compare_columns)
            )

    def index_coupons(self, definitions: DataFrame | None) -> None:
        """Replace the coupon index if the definitions were recomputed."""
        if definitions is not None:
            self.run.replace(schema.COUPON_INDEX, definitions)

    def restate_rows(self, table: Table, validated: DataFrame) -> None:
        """Like `upsert_rows`, but also delete stored rows whose key matches a rejected row."""
        stored = self.stored_like(table, validated)
        invalidated = stored.join(invalid_rows(validated), list(table.key), "left_semi")
        deletions = invalidated.withColumn(merge.ACTION_COLUMN, F.lit(merge.DELETED))
        changes = merge.upsert(validated, stored, table.key, _values(table))
        self._store(table, union_all([changes, deletions]))

    def stage(
        self, table: Table, validated: DataFrame, columns: Sequence[str]
    ) -> Table:
        """Write valid rows with their natural keys to a staging table instead of the target."""
        column_types = dict(validated.select(*columns).dtypes)
        staging_table = Table(
            f"clean_{table.origin.step}", column_types, origin=table.origin
        )
        self._store(staging_table, merge.insert_valid(validated))
        return staging_table

    def stored_like(self, table: Table, rows: DataFrame) -> DataFrame:
        """Return the stored rows that match `rows` on the key columns present in `rows`.

        An outer join would shuffle the entire table regardless of batch size. Filtering by the
        batch's keys first keeps the shuffle small. Files are sorted by key, so the key ranges
        also let the scan skip unrelated periods, files and pages.
        """
        if not self.run.row_count(table):
            return self.run.read(table)
        join_keys = [name for name in table.key if name in rows.columns]
        key_range = self.run.key_span(table)
        candidates = self.run.read(
            table, key_range and occupied_ranges(rows, table.key[0], key_range)
        )
        return candidates.join(rows.select(*join_keys), join_keys, "left_semi")

    def write_logs(self, extra_rejects: Sequence[DataFrame] = ()) -> None:
        """Append the run's rejects and metrics to the logs."""
        run = self.run
        rejects = [*run.rejects(), *extra_rejects]
        metrics = metrics_frame(run.spark, run.run_id, self.metrics)
        tasks = [lambda: run.append(schema.TABLE_METRICS, metrics)]
        if rejects:
            tasks.append(lambda: run.append(schema.REJECTED_ROWS, union_all(rejects)))
        run_parallel(run.spark, *tasks)

    def _stored_under(self, table: Table, validated: DataFrame) -> DataFrame:
        """Like `stored_like`, for cleaned rows whose joins make Spark's size estimate unreliable.

        The keys are computed once and materialized, excluding any outside the stored key range,
        such as new ids. Spark can then decide whether to broadcast them before shuffling the table.
        """
        if not (key_range := self.run.key_span(table)):
            return self.stored_like(table, validated)
        key_columns = [name for name in table.key if name in validated.columns]
        keys = land(
            validated.select(*key_columns).filter(in_ranges(table.key[0], [key_range]))
        )
        return (
            self.stored_like(table, keys.rows)
            if keys.count
            else self.run.read(table).limit(0)
        )

    def _verdicts(self, table: Table, validated: DataFrame) -> DataFrame:
        resolved = self.resolve(table, validated)
        if table.unique:
            # The uniqueness check rereads the rows; materialize to clean and join them only once.
            resolved = materialize(resolved.select(*table.columns, *VALIDATION_COLUMNS))
            stored = self._matching(table, resolved.select(table.unique))
            resolved = reject_unique_conflicts(
                resolved, stored, table.key[0], table.unique
            )
        return resolved

    def _members(self, reference: Reference, rows: DataFrame) -> DataFrame:
        dimension = reference.dimension
        if dimension is DIM_CARRIER:
            return self.run.read(dimension)
        natural_keys = rows.selectExpr(f"{reference.natural} AS {dimension.key[0]}")
        return self._matching(dimension, natural_keys)

    def _matching(self, table: Table, values: DataFrame) -> DataFrame:
        """Return stored rows matching `values`, possibly a superset, without key range pruning."""
        stored = self.run.read(table)
        if not self.run.published.row_count(table):
            return stored
        return stored.join(values.distinct(), values.columns, "left_semi")

    def _strays(self, table: Table) -> DataFrame | None:
        """Return the stored rows affected by this run's product version changes.

        These are bridge rows of deleted versions, or fact rows of updated or deleted versions,
        remapped to the version now valid on their date. Return None if no rows can be affected.
        """
        run = self.run
        product_write = self.run.written(DIM_PRODUCT)
        has_product_refs = (
            schema.PRODUCT in table.references and run.published.row_count(table)
        )
        if not (
            has_product_refs
            and product_write
            and (product_write.updated or product_write.deleted)
        ):
            return None
        actions = [merge.DELETED, merge.UPDATED] if table.dates else [merge.DELETED]
        changes = run.changes(DIM_PRODUCT, run.published.run_id)
        versions = changes.filter(F.col("action").isin(actions)).select(
            "product_key", "product_id"
        )
        rows = lookup(
            run.read(table).drop("product_id"), versions, "product_key", "inner"
        )
        if table.dates:
            dated_rows = rows.drop("product_key").withColumn(
                "day", date_of_key("date_key")
            )
            rows = attach_keys(dated_rows, [schema.PRODUCT], self._members)
        return rows.select(*table.columns)

    def _numbered(self, table: Table, changes: DataFrame) -> DataFrame:
        last_key = self.run.last_key(table)
        return merge.assign_surrogate_keys(
            changes, table.surrogate, table.key, last_key
        )

    def _store(
        self, table: Table, changes: DataFrame, is_side_effect: str = "false"
    ) -> None:
        """Write a change set. Rows matching `is_side_effect` are not counted as input rows."""
        start_time = perf_counter()
        counts = self.run.write(
            table, changes, **metric_count_exprs(table, is_side_effect)
        )
        self._measure(table, counts, perf_counter() - start_time)

    def _measure(
        self, table: Table, counts: Mapping[str, int], duration_sec: float
    ) -> None:
        for metric in table_metrics(
            table, counts, self.run.row_count(table), duration_sec
        ):
            self.metrics.append(metric)
            log.info("Run %d: %s", self.run.run_id, metric)


def build_record_outcomes(fact: Table, validated: DataFrame) -> DataFrame:
    """Return each record's outcome: loaded, or the first failed rule and its reason."""
    source = main_input(fact)
    return validated.selectExpr(
        f"'{source.name}' AS source_table",
        f"{record_id(source.key if len(source.key) > 1 else fact.key)} AS source_id",
        f"'{fact.name}' AS fact_table",
        f"coalesce({RULE}, '{LOADED}') AS outcome",
        f"{REASON} AS reason",
    )


def _explode_stock_spans(rows: DataFrame) -> DataFrame:
    """Explode spans of unchanged stock into daily rows. Applied last to keep the joins small."""
    return explode_spans_by_day(rows) if "last_day" in rows.columns else rows


def _find_unmatched_rows(
    stored: DataFrame, incoming: DataFrame, table: Table
) -> DataFrame:
    """Return the stored rows not matched by any incoming row or date span.

    The merge hint prevents a broadcast join: `incoming` is a full fact table whose keys compress
    so well that Spark would underestimate its size and collect it on the driver.
    """
    if "last_day" not in incoming.columns:
        return stored.join(incoming.hint("merge"), list(table.key), "left_anti")
    spans = incoming.selectExpr("product_id AS _owner", "day", "last_day").hint("merge")
    in_span = date_of_key("date_key").between(F.col("day"), F.col("last_day"))
    return stored.join(spans, F.expr("product_id = _owner") & in_span, "left_anti")


def _values(table: Table) -> list[str]:
    """Return the columns compared to detect updates."""
    return [
        name
        for name in table.columns
        if name not in (*table.key, table.surrogate, POLLED_AT)
    ]


def _with_rejects(changes: DataFrame, validated: DataFrame) -> DataFrame:
    rejects = invalid_rows(validated).withColumn(
        merge.ACTION_COLUMN, F.lit(merge.REJECTED)
    )
    return union_all([changes, rejects])
