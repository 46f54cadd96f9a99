"""Clean and validate categories, products, tags, inventory and coupon definitions."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.functions.dates import date_key
from starforge.functions.text import canonical_label, normalize_whitespace
from starforge.operators.dedup import latest_per_key
from starforge.operators.hierarchy import build_root_paths
from starforge.operators.joins import lookup
from starforge.operators.validation import REASON, RULE, Rule, apply_rules
from starforge.runtime.session import shuffle_partitions
from starforge.sources.labels import DISCOUNT_TYPES
from starforge.sources.tables import POLLED_AT

CATEGORY_LEVEL_COLUMNS = ("category_level1", "category_level2", "category_level3")
MISSING_LEVEL = "N/A"

PRODUCT_RULES = [
    Rule(
        "price_rule",
        "current_price IS NULL OR current_price < 0",
        "the price is %s",
        ["current_price"],
    )
]

STOCK_RULES = [
    Rule(
        "stock_rule",
        "stock_quantity IS NULL OR stock_quantity < 0",
        "the stock is %s as of %s",
        ["stock_quantity", "day"],
    )
]

COUPON_RULES = [
    Rule(
        "coupon_rule", "discount_type IS NULL", "the discount type is not a known one"
    ),
    Rule(
        "coupon_rule",
        "discount_value IS NULL OR discount_value < 0",
        "the discount value is %s",
        ["discount_value"],
    ),
    Rule(
        "coupon_window", "valid_until < valid_from", "the coupon ends before it starts"
    ),
]


def flatten_categories(categories: DataFrame) -> DataFrame:
    """Return each category's path from the root and the top three levels of that path."""
    normalized = categories.withColumn("name", normalize_whitespace("name"))
    return build_root_paths(normalized, "id", "parent_category_id", "name").selectExpr(
        "id AS category_id",
        "path_ids",
        "path",
        *(
            f"coalesce(get(path, {i}), '{MISSING_LEVEL}') AS {name}"
            for i, name in enumerate(CATEGORY_LEVEL_COLUMNS)
        ),
    )


def with_category_levels(products: DataFrame, tree: DataFrame) -> DataFrame:
    """Add category levels from a flattened tree, using `MISSING_LEVEL` for unknown categories."""
    joined = lookup(
        products, tree.select("category_id", *CATEGORY_LEVEL_COLUMNS), "category_id"
    )
    return joined.fillna(MISSING_LEVEL, list(CATEGORY_LEVEL_COLUMNS))


def clean_products(products: DataFrame, tree: DataFrame) -> DataFrame:
    """Clean and validate product attributes: name, description, category levels and price."""
    attributes = products.selectExpr(
        "id AS product_id",
        "category_id",
        "name",
        "description",
        "current_price",
        POLLED_AT,
    ).withColumns(
        {
            "name": normalize_whitespace("name"),
            "description": normalize_whitespace("description"),
        }
    )
    return apply_rules(with_category_levels(attributes, tree), PRODUCT_RULES)


def explode_tags(products: DataFrame) -> DataFrame:
    """Explode each product's tag array, dropping entries with a null `tag_id`."""
    exploded = products.selectExpr("id AS product_id", POLLED_AT, "inline(tags)")
    return exploded.filter("tag_id IS NOT NULL")


def clean_tags(products: DataFrame) -> DataFrame:
    """Return each tag with its most recently polled name, breaking ties by the smallest name."""
    tags = explode_tags(products).select(
        "tag_id", POLLED_AT, F.lower(normalize_whitespace("name")).alias("name")
    )
    age_sql = f"TIMESTAMP_NTZ '1970-01-01 00:00:00' - {POLLED_AT}"
    return apply_rules(
        tags.groupBy("tag_id").agg(F.expr(f"min_by(name, ({age_sql}, name)) AS name"))
    )


def clean_product_tags(products: DataFrame) -> DataFrame:
    """Return distinct product-tag pairs, with their occurrence count in `listed`."""
    grouped = explode_tags(products).groupBy("product_id", "tag_id")
    return apply_rules(grouped.agg(F.expr("count(*) AS listed")))


def clean_inventory(products: DataFrame, snapshot_date: date) -> DataFrame:
    """Validate product stock levels and add the snapshot date."""
    return _validate_stock(_stock(products).withColumn("day", F.lit(snapshot_date)))


def clean_stock_spans(states: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Build stock history as validity spans from `day` to `last_day`, inclusive.

    Each day uses the latest state polled by the end of that day. History extends to the latest poll
    across all products and is clipped to the given date range.
    """
    stock = _stock(states).withColumn("day", F.to_date(POLLED_AT))
    last_poll_date = stock.agg(F.max("day")).scalar()
    next_poll_date = F.lead("day").over(Window.partitionBy("product_id").orderBy("day"))
    valid_until = F.coalesce(F.date_sub("next_poll", 1), last_poll_date)
    spans = (
        latest_per_key(stock, ["product_id", "day"], POLLED_AT)
        .withColumn("next_poll", next_poll_date)
        .withColumns(
            {
                "day": F.greatest("day", F.lit(start_date)),
                "last_day": F.least(valid_until, F.lit(end_date)),
            }
        )
        .filter("day <= last_day")
        .drop("next_poll")
    )
    return _validate_stock(spans)


def split_spans_by_month(spans: DataFrame) -> DataFrame:
    """Split each span from `day` to `last_day` at month boundaries."""
    months = F.expr(
        "explode(sequence(trunc(day, 'month'), last_day, INTERVAL 1 MONTH))"
    )
    bounds = {
        "day": F.greatest("day", "_month"),
        "last_day": F.least("last_day", F.last_day("_month")),
    }
    return spans.withColumn("_month", months).withColumns(bounds).drop("_month")


def explode_spans_by_day(spans: DataFrame) -> DataFrame:
    """Explode spans into daily rows, repartitioning first so a small input uses the whole cluster.

    Range partitioning gives each task few months, so it writes few files regardless of the task
    count. A rejected span stays a single row, with its date range appended to the rejection reason.
    """
    annotated = apply_rules(spans).withColumn(
        REASON, F.expr(f"concat({REASON}, ' (from ', day, ' to ', last_day, ')')")
    )
    monthly_spans = split_spans_by_month(
        annotated.withColumn("last_day", F.expr(f"IF({RULE} IS NULL, last_day, day)"))
    )
    num_partitions = shuffle_partitions(spans.sparkSession)
    repartitioned = monthly_spans.repartitionByRange(
        num_partitions, F.trunc("day", "month"), "product_id"
    )
    daily_rows = repartitioned.withColumn(
        "day", F.expr("explode(sequence(day, last_day))")
    )
    return daily_rows.withColumn("date_key", date_key("day")).drop("last_day")


def get_latest_coupon_definitions(order_coupons: DataFrame) -> DataFrame:
    """Return each coupon's most recently polled definition, breaking ties by highest order id."""
    with_definition = order_coupons.filter("coupon IS NOT NULL")
    latest = latest_per_key(with_definition, ["coupon_id"], f"({POLLED_AT}, order_id)")
    return latest.select("coupon_id", "coupon.*")


def clean_coupons(definitions: DataFrame) -> DataFrame:
    """Uppercase codes and validate coupons. Open-ended windows and percentages above 100 pass."""
    cleaned_columns = {
        "code": F.upper(normalize_whitespace("code")),
        "discount_type": canonical_label("discount_type", DISCOUNT_TYPES),
    }
    return apply_rules(definitions.withColumns(cleaned_columns), COUPON_RULES)


def _stock(products: DataFrame) -> DataFrame:
    return products.selectExpr(
        "id AS product_id", "seller_id", "stock_quantity", POLLED_AT
    )


def _validate_stock(stock: DataFrame) -> DataFrame:
    return apply_rules(stock.withColumn("date_key", date_key("day")), STOCK_RULES)
