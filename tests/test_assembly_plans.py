"""Test that order assembly prunes unused columns."""

from starforge.plans.backfill import backfill
from starforge.plans.load import Loader
from starforge.sources.polled import PolledSource
from starforge.streaming import assembly
from starforge.streaming.feed import Feed
from starforge.warehouse.schema import DIMENSIONS
from tests.support.compare import rows_of
from tests.support.shop import Shop


def test_validated_records_contain_only_required_columns(
    spark, tmp_path, warehouse, monkeypatch
):
    source = PolledSource(spark, Shop.with_one_of_each().write(tmp_path))
    backfill(source, warehouse, DIMENSIONS)
    original_restate = Loader.restate_rows
    extra_columns = set()

    def restate_spy(loader, fact, validated_df):
        extra_columns.update(set(validated_df.columns) - set(fact.columns))
        original_restate(loader, fact, validated_df)

    monkeypatch.setattr(Loader, "restate_rows", restate_spy)
    assembly.start_order_assembly(
        Feed(spark, source.folder), warehouse, source
    ).awaitTermination()
    assert (
        rows_of(warehouse.read(assembly.RECORD_OUTCOMES), "outcome")
        == [("loaded",)] * 5
    )
    assert extra_columns == {"coupon_id", "_rule", "_reason"}
