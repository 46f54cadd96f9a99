"""Tests that enforcing a secondary unique constraint does not recompute the cleaning step."""

from starforge.cleaning.transactions import clean_reviews
from starforge.operators.history import MIN_EFFECTIVE_DATE, MAX_EFFECTIVE_DATE
from starforge.operators.validation import RULE
from starforge.plans.load import Loader
from starforge.sources.polled import PolledSource
from starforge.sources.tables import REVIEWS
from starforge.warehouse.schema import DIM_CUSTOMER, DIM_PRODUCT, FACT_REVIEW
from tests.support.compare import rows_of
from tests.support.plans import plan_of, capture_written_dataframes
from tests.support.shop import Shop
from tests.support.stored import publish_records


def test_uniqueness_check_scans_source_once(spark, tmp_path, warehouse, monkeypatch):
    shop = Shop()
    for review_id, item_id in [(1, 1), (2, 1), (3, 7), (4, 4)]:
        shop.add(REVIEWS, id=review_id, order_item_id=item_id)
    reviews_df = clean_reviews(
        PolledSource(spark, shop.write(tmp_path)).states(REVIEWS)
    )
    unbounded_validity = {
        "effective_from": MIN_EFFECTIVE_DATE,
        "effective_to": MAX_EFFECTIVE_DATE,
    }
    existing_records = {
        DIM_CUSTOMER: [{"customer_key": 1, "user_id": 1}],
        DIM_PRODUCT: [{"product_key": 1, "product_id": 1, **unbounded_validity}],
        FACT_REVIEW: [{"review_id": 9, "order_item_id": 7}],
    }
    publish_records(warehouse, existing_records)

    written_dfs = capture_written_dataframes(monkeypatch)
    with warehouse.start() as run:
        validated_df = Loader(run).judge(FACT_REVIEW, reviews_df)
    assert rows_of(validated_df, "review_id", RULE) == [
        (1, None),
        (2, "dedup"),
        (3, "dedup"),
        (4, None),
    ]
    plan_lines = [
        line for df in (validated_df, *written_dfs) for line in plan_of(df).splitlines()
    ]
    assert sum("FileScan" in line and "created_at" in line for line in plan_lines) == 1
