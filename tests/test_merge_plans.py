"""Tests that merging a small batch does not shuffle the target table."""

from starforge.operators.validation import apply_rules
from starforge.plans.load import Loader
from starforge.warehouse.schema import DIM_TAG
from tests.support.compare import rows_of
from tests.support.plans import capture_write_plans
from tests.support.stored import publish_records


def test_keys_from_joined_batch_filter_target_with_broadcast_semi_join(
    spark, warehouse, monkeypatch
):
    tags = [{"tag_key": key, "tag_id": key, "name": "old"} for key in (1, 2)]
    publish_records(warehouse, {DIM_TAG: tags})
    joined_df = spark.range(2, 5000).join(spark.range(-5000, 4), "id")
    plans = capture_write_plans(monkeypatch)
    with warehouse.start() as run:
        batch_df = apply_rules(joined_df.selectExpr("id AS tag_id", "'new' AS name"))
        Loader(run).overwrite_members(DIM_TAG, batch_df)

    merged_rows = rows_of(warehouse.read(DIM_TAG), "tag_id", "name", "tag_key <= 2")
    assert merged_rows == [(1, "old", True), (2, "new", True), (3, "new", False)]
    (semi_join,) = (line for line in plans[DIM_TAG].splitlines() if "LeftSemi" in line)
    assert "BroadcastHashJoin" in semi_join
