"""Tests for the physical plan properties the jobs need in order to scale."""

import re
from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.__main__ import main
from starforge.operators.joins import lookup
from starforge.operators.ranges import land_keys
from starforge.plans.extract import read_child_rows, read_new_and_open
from starforge.plans.load import Loader
from starforge.plans.star import DerivedStar
from starforge.sources import tables
from starforge.sources.polled import PolledSource
from starforge.warehouse import compaction, schema
from starforge.warehouse.fixed import build_calendar
from tests.support.compare import rows_of
from tests.support.shop import Shop


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def sum_scan_metric(df: DataFrame, table: str, metric: str) -> int:
    """Sum a metric over all file scans of a table. The DataFrame must be collected first."""
    total = 0
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            nodes.append(node.executedPlan())
        elif node_type.endswith("QueryStageExec"):
            nodes.append(node.plan())
        elif (
            node_type == "FileSourceScanExec"
            and table in node.relation().inputFiles()[0]
        ):
            total += node.metrics().apply(metric).value()
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    return total


def test_watermark_and_snapshot_filters_are_pushed_down(spark, messy_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    source = PolledSource(spark, messy_dir, datetime(2026, 3, 1))
    plan = get_executed_plan(read_new_and_open(source, tables.ADDRESSES, watermark=7))
    assert "GreaterThan(id,7)" in plan and "LessThanOrEqual(polled_at," in plan
    assert "address_line1" not in plan
    assert plan.count("Exchange") == 1


def test_current_rows_scan_prunes_unused_columns(spark, messy_dir):
    plan = get_executed_plan(
        PolledSource(spark, messy_dir).current(tables.PRODUCTS).select("seller_id")
    )
    assert (
        "ReadSchema: struct<id:bigint,seller_id:bigint,polled_at:timestamp_ntz>" in plan
    )
    assert "partial_max_by" in plan


def test_descriptions_are_not_shuffled_unless_selected(spark, messy_dir):
    versions_df = DerivedStar(PolledSource(spark, messy_dir)).dimension(
        schema.DIM_PRODUCT
    )
    assert "max_by(description" in get_executed_plan(versions_df)
    assert "max_by(description" not in get_executed_plan(
        versions_df.select("current_price")
    )


def test_skew_join_applies_between_aggregations_on_join_key(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    skewed_key_expr = "IF(id % 3 = 0, 0, id) AS parent"
    skewed_df = spark.range(300_000).selectExpr(
        skewed_key_expr, "xxhash64(id) AS value"
    )
    parents_df = spark.range(1000).groupBy(F.expr("id % 500 AS parent")).count()
    totals_df = (
        lookup(skewed_df, parents_df, "parent").groupBy("parent").max("value", "count")
    )
    totals_df.toArrow()
    assert "skew=true" in get_executed_plan(totals_df)


@pytest.mark.parametrize("fact", [schema.BRIDGE_PRODUCT_TAG, *schema.FACTS], ids=str)
def test_fact_plans_avoid_python_udfs_cross_joins_and_forced_broadcasts(
    spark, messy_dir, configure, fact
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = get_executed_plan(
        DerivedStar(PolledSource(spark, messy_dir)).screened(fact, "effective_from")
    )
    assert not re.search("Python|Cartesian|Broadcast", plan)
    assert not re.search(r"Sort .*\n.*SinglePartition", plan)


def test_order_line_deduplication_avoids_sort(spark, messy_dir):
    plan = get_executed_plan(
        read_new_and_open(PolledSource(spark, messy_dir), tables.ORDER_ITEMS, None)
    )
    assert (
        "HashAggregate" in plan and "Sort" not in plan and plan.count("Exchange") == 1
    )


def test_old_open_order_does_not_force_scan_of_closed_orders(spark, tmp_path):
    rows_read = []
    for order_count in (20_000, 200_000):
        source_dir = tmp_path / str(order_count)
        order_items = (
            Shop()
            .add(tables.ORDER_ITEMS)
            .arrow(tables.ORDER_ITEMS)
            .take([0] * order_count)
        )
        for index, column in enumerate(["id", "order_id"]):
            order_items = order_items.set_column(
                index, column, pa.array(range(order_count))
            )
        source_dir.mkdir()
        pq.write_table(
            order_items, source_dir / "order_items.parquet", row_group_size=1000
        )
        open_orders = land_keys(
            spark.range(order_count - 100, order_count).union(spark.range(7, 8))
        )
        source = PolledSource(spark, str(source_dir))
        fetched_df = read_child_rows(
            source, tables.ORDER_ITEMS, "order_id", open_orders
        )
        assert len(fetched_df.toArrow()) == 101
        rows_read.append(
            sum_scan_metric(fetched_df, "order_items.parquet", "numOutputRows")
        )
    assert rows_read == [2000, 2000]


def test_single_day_inventory_merge_scans_only_its_month(spark, warehouse):
    inventory_table = schema.FACT_INVENTORY_DAILY
    dates_df = build_calendar(spark, date(2025, 1, 1), date(2025, 12, 31)).select(
        "date_key"
    )
    df = dates_df.withColumns(
        {name: F.lit(None) for name in list(inventory_table.columns)[1:]}
    )
    df = df.withColumn("product_id", F.lit(1))
    with warehouse.start() as run:
        run.append(inventory_table, df)
    with warehouse.start() as run:
        target_df = Loader(run).stored_like(
            inventory_table, df.filter("date_key = 20250704")
        )
        assert len(target_df.toArrow()) == 1
    assert (
        run.file_count(inventory_table),
        sum_scan_metric(target_df, inventory_table.name, "numFiles"),
    ) == (12, 1)


def test_reclustering_enables_file_skipping_without_changing_data(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(compaction, "_ROWS_PER_FILE", 1000)
    monkeypatch.setattr("starforge.__main__.build_session", lambda: spark)
    sales_table = schema.FACT_SALES
    df = spark.range(4000).withColumns(
        {name: F.lit(None) for name in sales_table.columns}
    )
    df = df.withColumn("order_item_id", F.col("id")).repartition(4, "id")
    with warehouse.start() as run:
        run.append(sales_table, df)
    before = warehouse.snapshot()
    assert main(["recluster", "--warehouse", warehouse.location]) == 0
    after = warehouse.snapshot()

    rows_read = []
    for snapshot in (before, after):
        recent_df = snapshot.read(sales_table, [(3900, 3999)])
        assert len(recent_df.toArrow()) == 100
        rows_read.append(sum_scan_metric(recent_df, sales_table.name, "numOutputRows"))
    assert rows_read[0] == 4000 and rows_read[1] < 1500
    assert rows_of(after.read(sales_table)) == rows_of(before.read(sales_table))
    assert after.row_count(sales_table) == 4000 and not after.changed_since(
        sales_table, before.run_id
    )
