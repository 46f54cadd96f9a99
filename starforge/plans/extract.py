"""Extract one incremental batch from the source and materialize it as Parquet.

Users, addresses and reviews are read once, when their id exceeds the watermark. Orders, payments,
shipments and returns are also re-read while they remain open, orders together with their line
items and coupons. Carts use a timestamp watermark with a short lookback, and catalog changes are
detected by digest and fingerprint. The first run is a full load, unless a batch size is set.

Rows are filtered before being deduplicated to their latest state, so only the batch is shuffled.
A table whose edition (source version) matches the previous run's is not scanned for new records.
"""

from dataclasses import dataclass, field, replace
from datetime import date, datetime, timedelta
from functools import cache, partial
from time import perf_counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.cleaning.catalog import clean_tags, get_latest_coupon_definitions
from starforge.functions.digests import row_fingerprint, table_digest
from starforge.operators.capture import select_lowest_ids, filter_since_watermark
from starforge.operators.dedup import latest_per_key_with_duplicate_flag, latest_per_key
from starforge.operators.joins import priority_union
from starforge.operators.ranges import land_keys
from starforge.plans.metrics import EXTRACT, Metric
from starforge.plans.positions import (
    ID_TABLES,
    LIFECYCLES,
    TRANSACTION_TABLES,
    Positions,
    Progress,
    merge_product_index,
    build_product_index,
)
from starforge.runtime.frames import union_all
from starforge.runtime.parallel import map_parallel, run_parallel
from starforge.runtime.scratch import Landed, land, scratch_dir
from starforge.sources.base import Source
from starforge.sources.tables import (
    CART_ITEMS,
    CATEGORIES,
    ORDER_COUPONS,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    POLLED_AT,
    PRODUCTS,
    RETURNS,
    SHIPMENTS,
    SOURCE_TABLES,
    USERS,
    SourceTable,
)

# In these tables a redelivered record overwrites the earlier one, so duplicates are not logged.
OVERWRITTEN_TABLES = (ORDERS, CATEGORIES, CART_ITEMS)

_STOCK_COLUMNS = ("id", "seller_id", "stock_quantity", POLLED_AT)


@dataclass(frozen=True)
class ExtractSettings:
    """Incremental extraction settings. `lookback` captures cart rows that commit late.

    `batch_size` limits the number of new ids read per transaction table in one run, deferring the
    rest of the backlog to the next. By default there is no limit.
    """

    lookback: timedelta = timedelta(minutes=5)
    batch_size: int | None = None


@dataclass(frozen=True)
class CatalogScan:
    """The result of catalog change detection.

    `changed` holds the products to reprocess and `stock` those that need an inventory snapshot.
    `relinked` holds products whose values or tags changed; its `links` statistic counts their tag
    links. `tags` holds all tags with their cleaned names, if any of them changed. `unsaved` holds
    the entries to upsert into the stored product index.
    """

    categories: Landed
    tree_changed: bool
    changed: Landed
    stock: Landed
    relinked: Landed
    tags: Landed
    unsaved: Landed

    @classmethod
    def of_nothing(cls, source: Source) -> "CatalogScan":
        """Return an empty scan for a catalog that is known to be unchanged."""
        index = build_product_index(source)
        empty = Landed(index.limit(0), 0, {"links": 0})
        categories, tags = map(
            Landed.nothing, (source.states(CATEGORIES), clean_tags(index))
        )
        return cls(categories, False, empty, empty, empty, tags, empty)


def scan_catalog(
    source: Source, positions: Positions, known: DataFrame, run_date: date | None
) -> CatalogScan:
    """Detect catalog changes against the stored index `known`, and advance `positions`.

    If the source supports incremental reads, only new states are read and merged into the index.
    A category tree change can affect any product's hierarchy, so it marks all products as changed.
    A changed product may get a new version, which needs its tag links. A full inventory snapshot
    is read once per `run_date`.
    """
    new_states = _read_new_states(source, positions, PRODUCTS)
    if new_states is None:
        previous, current = known, build_product_index(source)
    else:
        previous = known.join(
            land_keys(new_states.select("id")).rows, F.expr("id = key"), "left_semi"
        )
        current = merge_product_index(new_states, previous)
    categories, polled = run_parallel(
        source.spark,
        lambda: land(
            source.current(CATEGORIES),
            digest=table_digest(row_fingerprint(*CATEGORIES.fields)),
        ),
        lambda: land(current, links=_count_links()),
    )
    index = (
        polled.rows
        if new_states is None
        else priority_union(polled.rows, known, PRODUCTS.key)
    )
    get_full_index = cache(
        lambda: polled if new_states is None else land(index, links=_count_links())
    )

    tree_changed = positions.swap_digest(CATEGORIES.name, categories.figures["digest"])
    if tree_changed:
        changed = relinked = get_full_index()
    else:
        changed, relinked = _find_changed_products(polled.rows, previous)
    tags = _skip_if_unchanged(
        positions, "tags", _land_with_digest(clean_tags(source.tag_lists(index)))
    )
    stock = (
        get_full_index()
        if run_date and positions.swap_stock_date(run_date)
        else changed
    )
    # Incremental merges need each product's last poll time; full comparisons only need fingerprints.
    index_updates = polled if positions.cursor(PRODUCTS) else relinked
    return CatalogScan(
        categories, tree_changed, changed, stock, relinked, tags, index_updates
    )


@dataclass(frozen=True)
class CouponScan:
    """`definitions` holds all coupons if any changed. `unsaved` must replace the stored index."""

    definitions: Landed
    unsaved: DataFrame | None = None


def scan_coupons(source: Source, positions: Positions, known: DataFrame) -> CouponScan:
    """Detect coupon changes against the stored definitions `known`, and advance `positions`.

    A coupon is defined by its latest redemption, so one that matches the stored definition changes
    nothing. Only coupons with a mismatching new state are recomputed from their history.
    """
    new_states = _read_new_states(source, positions, ORDER_COUPONS)
    if new_states is None:
        definitions = source.coupons()
    else:
        mismatched_ids = land_keys(_find_mismatched_coupons(new_states, known))
        if not mismatched_ids.count:
            return CouponScan(Landed.nothing(known))
        redemptions = read_child_rows(
            source, ORDER_COUPONS, "coupon_id", mismatched_ids
        )
        unchanged = known.join(
            mismatched_ids.rows, F.expr("coupon_id = key"), "left_anti"
        )
        definitions = get_latest_coupon_definitions(redemptions).unionByName(unchanged)
    landed = _land_with_digest(definitions)
    new_index = landed.rows if positions.cursor(ORDER_COUPONS) else None
    return CouponScan(_skip_if_unchanged(positions, "coupons", landed), new_index)


def _read_new_states(
    source: Source, positions: Positions, table: SourceTable
) -> DataFrame | None:
    """Advance the table's cursor and return states since the previous one, or None if unknown."""
    cursor = positions.cursor(table)
    positions.move_cursor(table, source.cursor(table))
    return source.states_since(table, cursor) if cursor else None


def _find_mismatched_coupons(redemptions: DataFrame, known: DataFrame) -> DataFrame:
    stored = known.select(
        "coupon_id", F.struct(*known.drop("coupon_id").columns).alias("_known")
    )
    joined = (
        redemptions.select("coupon_id", "coupon")
        .distinct()
        .join(stored, "coupon_id", "left")
    )
    return joined.filter("coupon IS DISTINCT FROM _known").select("coupon_id")


def _find_changed_products(
    index: DataFrame, fingerprints: DataFrame
) -> tuple[Landed, Landed]:
    """Return products with changed values, and products with changed values or tag links."""
    stored = fingerprints.selectExpr(
        "id", "fingerprint AS _values", "link_fingerprint AS _links"
    )
    changes = land(
        index.join(stored, "id", "left")
        .withColumn("_changed", F.expr("fingerprint IS DISTINCT FROM _values"))
        .filter("_changed OR link_fingerprint IS DISTINCT FROM _links"),
        changed=F.count_if("_changed"),
        links=_count_links(),
    )
    return Landed(changes.rows.filter("_changed"), changes.figures["changed"]), changes


def _count_links() -> Column:
    return F.expr(
        "coalesce(sum(array_size(array_distinct(array_compact(tags.tag_id)))), 0)"
    )


def _land_with_digest(rows: DataFrame) -> Landed:
    return land(rows, digest=table_digest(row_fingerprint(*rows.columns)))


def _skip_if_unchanged(positions: Positions, name: str, landed: Landed) -> Landed:
    changed = positions.swap_digest(name, landed.figures["digest"])
    return landed if changed else Landed.nothing(landed.rows)


def read_recent_cart_items(
    source: Source, watermark: datetime | None, lookback: timedelta
) -> DataFrame:
    """Read current cart rows added since `watermark - lookback`, or all without a watermark."""
    states = source.states(CART_ITEMS)
    if watermark is not None:
        active_carts = filter_since_watermark(
            states, "added_at", watermark, lookback
        ).select("cart_id")
        states = source.states_with(CART_ITEMS, "cart_id", land_keys(active_carts))
    return filter_since_watermark(
        _get_latest_records(CART_ITEMS, states), "added_at", watermark, lookback
    )


def read_new_and_open(
    source: Source,
    table: SourceTable,
    watermark: int | None,
    open_ids: DataFrame | None = None,
    batch_size: int | None = None,
    may_have_grown: bool = True,
) -> DataFrame:
    """Read the latest state of records above the watermark and of open records at or below it."""
    states = source.states_above(table, watermark)
    if not may_have_grown:
        states = states.limit(0)
    elif batch_size:
        states = source.states_with(
            table, "id", land_keys(select_lowest_ids(states, batch_size))
        )
    if watermark is not None and open_ids is not None:
        # Open order ids repeat once per line item; other tables have one row per id.
        open_keys = land_keys(
            open_ids.filter(f"id <= {watermark}"), may_repeat=table is ORDERS
        )
        states = states.unionByName(source.states_with(table, "id", open_keys))
    return _get_latest_records(table, states)


def read_child_rows(
    source: Source, table: SourceTable, foreign_key: str, parents: Landed
) -> DataFrame:
    """Read the latest state of records whose `foreign_key` matches one of the parent keys."""
    states = source.states_with(table, foreign_key, parents)
    if foreign_key in table.key:
        return _get_latest_records(table, states)
    # The foreign key may have changed, so filter on each record's latest state.
    candidates = _get_latest_records(
        table, source.states_with(table, "id", land_keys(states.select("id")))
    )
    return candidates.join(parents.rows, F.expr(f"{foreign_key} = key"), "left_semi")


@dataclass
class Batch:
    """One run's extract, materialized as Parquet. `state` is pending until the run publishes it.

    `unchanged` holds the tables that have not changed since a run last fully caught up on them.
    `backlogs` holds the count and maximum of the new ids for tables read without a batch limit.
    """

    state: dict[str, str]
    unchanged: set[SourceTable] = field(default_factory=set)
    backlogs: dict[SourceTable, tuple[int, int]] = field(default_factory=dict)
    selected: dict[SourceTable, Landed] = field(default_factory=dict)
    missing_parents: dict[SourceTable, Landed] = field(default_factory=dict)
    fetched_parents: dict[SourceTable, Landed] = field(default_factory=dict)
    catalog: CatalogScan | None = None
    coupons: CouponScan | None = None
    metrics: list[Metric] = field(default_factory=list)

    def parents(self, table: SourceTable) -> DataFrame:
        """Return one row per parent record, preferring selected rows over fetched ones."""
        fetched = self.fetched_parents.get(table)
        if fetched is None or not fetched.count:
            return self.selected[table].rows
        return priority_union(self.selected[table].rows, fetched.rows, table.key)


class Extraction:
    """Extracts one batch from a source snapshot into `folder`."""

    def __init__(
        self,
        source: Source,
        progress: Progress,
        run_date: date,
        settings: ExtractSettings = ExtractSettings(),
        folder: str | None = None,
    ):
        self._source = source
        self._progress = progress
        self._run_date = run_date
        self._settings = settings
        self._folder = folder or scratch_dir(source.spark, "batch")
        self._batch = Batch(dict(progress.state))
        self._positions = Positions(self._batch.state)
        self._reads_everything = (
            self._positions.is_first_run() and not settings.batch_size
        )
        self.unchanged = self._batch.unchanged
        for table, version in map_parallel(
            source.spark, SOURCE_TABLES, self._edition
        ).items():
            if not self._positions.swap_edition(table, version):
                self.unchanged.add(table)

    def select(self) -> Batch:
        """Extract and materialize the new, open and changed records of every table."""
        run_parallel(
            self._source.spark,
            self._orders_with_children,
            self._catalog,
            self._coupons,
            self._carts,
            *(
                partial(self._new_and_open, table)
                for table in ID_TABLES
                if table is not ORDERS
            ),
        )
        return self._batch

    def select_with_parents(self) -> Batch:
        """Extract the batch, then fetch its missing parent records."""
        self.select()
        return self.fetch_parents()

    def fetch_parents(self) -> Batch:
        """Fetch, by key, the parent records that the batch references but does not contain."""
        batch = self._batch
        if self._reads_everything:
            return batch
        rows = {table: landed.rows for table, landed in batch.selected.items()}
        order_items = self._fetch(ORDER_ITEMS, "order_item_id", rows[RETURNS])
        run_parallel(
            self._source.spark,
            lambda: self._fetch(
                ORDERS, "order_id", rows[PAYMENTS], rows[SHIPMENTS], order_items
            ),
            lambda: self._fetch(PRODUCTS, "product_id", rows[ORDER_ITEMS], order_items),
            lambda: self._fetch(USERS, "seller_id", rows[PRODUCTS]),
        )
        return batch

    def _edition(self, table: SourceTable) -> str | None:
        """Return the source version used to detect an unchanged table.

        Throttled tables have none, because a run may leave rows unread. The cart version includes
        the lookback, because changing it selects different rows.
        """
        if self._settings.batch_size and table in TRANSACTION_TABLES:
            return None
        version = self._source.edition(table)
        if version and table is CART_ITEMS:
            return f"{version}/{self._settings.lookback}"
        return version

    def _new_and_open(self, table: SourceTable) -> Landed:
        if table in self.unchanged and table not in LIFECYCLES:
            self._batch.backlogs[table] = (0, 0)
            return self._keep_none(table)
        watermark = self._positions.watermark(table)
        batch_size = self._settings.batch_size if table in TRANSACTION_TABLES else None
        rows = read_new_and_open(
            self._source,
            table,
            watermark,
            self._progress.open_ids(table) if table in LIFECYCLES else None,
            batch_size,
            may_have_grown=table not in self.unchanged,
        )
        new_count_expr = (
            F.count("id") if watermark is None else F.count_if(F.col("id") > watermark)
        )
        landed = self._keep(
            table, rows, lowest=F.min("id"), highest=F.max("id"), new=new_count_expr
        )
        new_count = landed.figures["new"]
        max_id = landed.figures["highest"]
        self._positions.advance_watermark(table, max_id)
        if not batch_size:
            self._batch.backlogs[table] = (new_count, max_id if new_count else 0)
        return landed

    def _orders_with_children(self) -> None:
        source = self._source
        child_tables = (ORDER_ITEMS, ORDER_COUPONS)
        if self._reads_everything:
            full_load_tasks = [partial(self._keep_all, table) for table in child_tables]
            run_parallel(
                source.spark, partial(self._new_and_open, ORDERS), *full_load_tasks
            )
            return
        orders = self._new_and_open(ORDERS)
        order_ids = Landed(
            orders.rows.selectExpr("id AS key"), orders.count, orders.figures
        )
        map_parallel(
            source.spark,
            child_tables,
            lambda table: self._keep(
                table, read_child_rows(source, table, "order_id", order_ids)
            ),
        )

    def _carts(self) -> None:
        rows = read_recent_cart_items(
            self._source, self._positions.cart_time(), self._settings.lookback
        )
        landed = self._keep(CART_ITEMS, rows, latest=F.max("added_at"))
        self._positions.advance_cart_time(landed.figures["latest"])

    def _catalog(self) -> None:
        source, start_time = self._source, perf_counter()
        if self.unchanged >= {CATEGORIES, PRODUCTS}:
            scan = CatalogScan.of_nothing(source)
            if self._positions.swap_stock_date(self._run_date):
                scan = replace(
                    scan, stock=land(self._progress.products.select(*_STOCK_COLUMNS))
                )
        else:
            scan = scan_catalog(
                source, self._positions, self._progress.products, self._run_date
            )
        self._batch.catalog, self._batch.selected[CATEGORIES] = scan, scan.categories
        for name, count in {
            CATEGORIES.name: scan.categories.count if scan.changed.count else 0,
            "tags": scan.tags.count,
            "product_tags": scan.relinked.figures["links"],
            "inventory": scan.stock.count,
        }.items():
            self._measure(name, count, start_time)
        if scan.tree_changed:
            self._keep_all(PRODUCTS)
        elif scan.changed.count:
            states = source.states_with(
                PRODUCTS, "id", land_keys(scan.changed.rows.select("id"))
            )
            self._keep(PRODUCTS, _get_latest_records(PRODUCTS, states))
        else:
            self._keep_none(PRODUCTS)

    def _coupons(self) -> None:
        stored = self._progress.coupons
        start_time = perf_counter()
        if ORDER_COUPONS in self.unchanged:
            self._batch.coupons = CouponScan(Landed.nothing(stored))
        else:
            self._batch.coupons = scan_coupons(self._source, self._positions, stored)
        self._measure("coupons", self._batch.coupons.definitions.count, start_time)

    def _fetch(
        self, table: SourceTable, foreign_key: str, *children: DataFrame
    ) -> DataFrame:
        parent_ids = union_all(
            child.selectExpr(f"{foreign_key} AS id") for child in children
        )
        missing_ids = land_keys(
            parent_ids.join(self._batch.selected[table].rows, "id", "left_anti")
        )
        rows = _get_latest_records(
            table, self._source.states_with(table, "id", missing_ids)
        )
        name = f"fetched_{table.name}"
        fetched = self._land(name, rows) if missing_ids.count else Landed.nothing(rows)
        self._batch.missing_parents[table] = missing_ids
        self._batch.fetched_parents[table] = fetched
        return fetched.rows

    def _keep_all(self, table: SourceTable) -> Landed:
        return self._keep(table, _get_latest_records(table, self._source.states(table)))

    def _keep_none(self, table: SourceTable) -> Landed:
        self._batch.selected[table] = Landed.nothing(
            _get_latest_records(table, self._source.states(table))
        )
        self._measure(table.name, 0, perf_counter())
        return self._batch.selected[table]

    def _keep(
        self, table: SourceTable, rows: DataFrame, **aggregates: Column
    ) -> Landed:
        landed = self._batch.selected[table] = self._land(
            table.name, rows, **aggregates
        )
        return landed

    def _land(self, name: str, rows: DataFrame, **aggregates: Column) -> Landed:
        start_time = perf_counter()
        landed = land(rows, f"{self._folder}/{name}", **aggregates)
        self._measure(name, landed.count, start_time)
        return landed

    def _measure(self, name: str, count: int, start_time: float) -> None:
        duration_sec = perf_counter() - start_time
        self._batch.metrics.append(
            Metric(EXTRACT, name, count, count, duration_sec=duration_sec)
        )


def _get_latest_records(table: SourceTable, states: DataFrame) -> DataFrame:
    if table in OVERWRITTEN_TABLES:
        return latest_per_key(states.drop(*table.unused), table.key, POLLED_AT)
    epoch_micros = f"({POLLED_AT} - TIMESTAMP_NTZ '1970-01-01 00:00:00') div INTERVAL 1 MICROSECOND"
    timestamped = states.drop(*table.unused).withColumn("_moment", F.expr(epoch_micros))
    return latest_per_key_with_duplicate_flag(timestamped, table.key, "_moment").drop(
        "_moment"
    )
