"""Denormalized export of the sales star schema, for reporting tools without join support."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.cleaning.catalog import CATEGORY_LEVEL_COLUMNS
from starforge.functions.money import MONEY_TYPE
from starforge.operators.joins import lookup
from starforge.plans.star import Star, open_star
from starforge.runtime.parallel import run_parallel
from starforge.runtime.scratch import materialize
from starforge.runtime.session import tune_for_input_size
from starforge.warehouse import schema
from starforge.warehouse.store import Warehouse
from starforge.warehouse.table import Table

FLAT_SALES = Table(
    "flat_sales",
    {
        "order_item_id": "bigint",
        "order_id": "bigint",
        "full_date": "date",
        "year": "int",
        "quarter": "int",
        "month_name": "string",
        "weekday_name": "string",
        "is_weekend": "boolean",
        "user_id": "bigint",
        "customer_name": "string",
        "seller_id": "bigint",
        "seller_name": "string",
        "city": "string",
        "state": "string",
        "country": "string",
        "product_id": "bigint",
        "product_name": "string",
        "list_price": MONEY_TYPE,
        **dict.fromkeys(CATEGORY_LEVEL_COLUMNS, "string"),
        "tags": "array<string>",
        "order_status": "string",
        "quantity": "bigint",
        "subtotal": MONEY_TYPE,
        "allocated_discount": MONEY_TYPE,
    },
    key=("order_item_id",),
)

_VERSION_KEY = ["product_id", "effective_from"]


def sales_star_export(
    spark: SparkSession, location: str, target_dir: str | None = None
) -> DataFrame:
    """Export each sales line with its date, customer, seller, geography, product version and tags.

    The previous export is replaced atomically, so readers never see partial output.
    """
    star = open_star(spark, location)
    with tune_for_input_size(spark, star.total_bytes()):
        flat_sales = _flat_sales(star, spark)
        with Warehouse.at_or_temporary(spark, target_dir).start() as run:
            run.replace(FLAT_SALES, flat_sales)
    return run.read(FLAT_SALES)


def _flat_sales(star: Star, spark: SparkSession) -> DataFrame:
    """Denormalize sales, joining the wide product text and tags late to avoid shuffling them."""
    keys = [
        "order_item_id",
        "order_id",
        "user_id",
        "seller_id",
        "day",
        *star.version_columns,
    ]
    attributes = ["order_status", "city", "state", "country"]
    measures = ["quantity", "subtotal", "allocated_discount"]
    sales, customers, sellers, versions = run_parallel(
        spark,
        lambda: star.fact(
            schema.FACT_SALES, *dict.fromkeys(keys), *attributes, *measures
        ),
        lambda: materialize(
            star.dimension(schema.DIM_CUSTOMER).select("user_id", "full_name")
        ),
        lambda: materialize(
            star.dimension(schema.DIM_SELLER).select("user_id", "full_name")
        ),
        lambda: materialize(_versions_with_tags(star)),
    )
    sales = lookup(sales, customers.toDF("user_id", "customer_name"), "user_id")
    sales = lookup(sales, sellers.toDF("seller_id", "seller_name"), "seller_id")
    sales = star.with_version(sales, versions).withColumnRenamed("day", "full_date")
    sales = lookup(sales, star.dimension(schema.DIM_DATE), "full_date")
    return sales.withColumn("tags", F.expr("coalesce(tags, array())"))


def _versions_with_tags(star: Star) -> DataFrame:
    versions = star.dimension(schema.DIM_PRODUCT).selectExpr(
        *_VERSION_KEY,
        "effective_to",
        "name AS product_name",
        "current_price AS list_price",
        *CATEGORY_LEVEL_COLUMNS
    )
    return versions.join(_version_tags(star), _VERSION_KEY, "left")


def _version_tags(star: Star) -> DataFrame:
    """Collect tags into one array per product version to avoid join fan-out."""
    bridge = star.fact(schema.BRIDGE_PRODUCT_TAG, *_VERSION_KEY, "tag_id")
    tag_names = lookup(
        bridge, star.dimension(schema.DIM_TAG).select("tag_id", "name"), "tag_id"
    )
    return tag_names.groupBy(*_VERSION_KEY).agg(
        F.expr("sort_array(collect_list(name)) AS tags")
    )
