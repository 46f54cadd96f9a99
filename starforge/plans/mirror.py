"""Mirror raw source tables, as a point-in-time export or as copies reloaded only on change."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.cleaning.catalog import explode_tags
from starforge.functions.digests import hash_sum, row_checksum, table_digest
from starforge.plans.positions import Positions
from starforge.runtime.frames import union_all
from starforge.runtime.parallel import map_parallel
from starforge.sources.base import Source
from starforge.sources.tables import CATEGORIES, PRODUCTS, SOURCE_TABLES
from starforge.warehouse.store import Snapshot, Warehouse
from starforge.warehouse.table import Table

EXPORTED_TABLES = {
    table: Table(
        table.name,
        {
            name: dtype
            for name, dtype in table.columns.items()
            if name not in table.unused
        },
        table.key,
    )
    for table in SOURCE_TABLES
}

# Fields included in each catalog table's checksum. Long text fields are hashed with CRC-32 first.
CHECKSUM_FIELDS = {
    "categories": ("id", "parent_category_id", "name"),
    "products": (
        "id",
        "category_id",
        "seller_id",
        "current_price",
        "stock_quantity",
        "version",
        "crc32(name)",
        "crc32(description)",
    ),
    "product_tags": ("product_id", "tag_id"),
}


@dataclass(frozen=True)
class ReloadCheck:
    """The result of comparing a table's current digest with its stored digest."""

    table_name: str
    digest: str
    reloaded: bool
    rows_read: int


def export_snapshot(source: Source, target: Warehouse) -> Snapshot:
    """Publish the current raw rows of all source tables, excluding unused columns.

    The export atomically replaces any previous one.
    """
    with source.snapshot() as snapshot, target.start() as run:
        map_parallel(
            source.spark,
            SOURCE_TABLES,
            lambda table: run.replace(EXPORTED_TABLES[table], snapshot.current(table)),
        )
    return run


def catalog_checksums(source: Source) -> DataFrame:
    """Compute the row count, hash sum and digest of each catalog table."""
    return union_all(
        rows.select(row_checksum(*CHECKSUM_FIELDS[name]).alias("checksum")).agg(
            F.lit(name).alias("table_name"),
            F.expr("count(*) AS row_count"),
            hash_sum("checksum").alias("hash_sum"),
            table_digest("checksum").alias("digest"),
        )
        for name, rows in _catalog(source).items()
    )


def reload_changed(source: Source, target: Warehouse) -> list[ReloadCheck]:
    """Replace the stored copy of each catalog table whose digest has changed."""
    with source.snapshot([CATEGORIES, PRODUCTS]) as snapshot, target.start() as run:
        tables = _catalog(snapshot)
        positions = Positions(run.state)
        digests = dict(
            catalog_checksums(snapshot).select("table_name", "digest").collect()
        )

        def reload_if_changed(name: str) -> ReloadCheck:
            mirror_table = Table(f"copy_of_{name}", dict(tables[name].dtypes))
            if not positions.swap_digest(mirror_table.name, digests[name]):
                return ReloadCheck(name, digests[name], False, 0)
            run.replace(mirror_table, tables[name])
            return ReloadCheck(name, digests[name], True, run.row_count(mirror_table))

        return list(map_parallel(source.spark, tables, reload_if_changed).values())


def _catalog(source: Source) -> dict[str, DataFrame]:
    products = source.current(PRODUCTS)
    return {
        "categories": source.current(CATEGORIES),
        "products": products.drop("tags"),
        "product_tags": explode_tags(products)
        .select("product_id", "tag_id")
        .distinct(),
    }
