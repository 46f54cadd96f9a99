"""Tests that drift detection compares two star schemas on numeric join keys."""

from starforge.audits.drift import detect_drift
from starforge.plans.star import StoredStar
from starforge.warehouse.schema import DIM_PRODUCT, FACT_REVIEW
from starforge.warehouse.store import Warehouse
from tests.support.compare import rows_of
from tests.support.plans import plan_of, capture_written_dataframes
from tests.support.stored import publish_records


def test_drift_avoids_joins_on_string_ids_and_product_versions(
    spark, tmp_path, monkeypatch
):
    def build_star(name: str, ratings: dict) -> StoredStar:
        reviews = [
            {"review_id": key, "rating": rating} for key, rating in ratings.items()
        ]
        records = {
            FACT_REVIEW: reviews,
            DIM_PRODUCT: [{"product_key": 1, "product_id": 1}],
        }
        return StoredStar(
            publish_records(Warehouse(spark, str(tmp_path / name)), records)
        )

    stored = build_star("stored", {None: 1, 1: None, 2: 2, 3: 3})
    expected = build_star("expected", {None: 1, 1: None, 2: 5, 4: 4})
    written_dfs = capture_written_dataframes(monkeypatch)
    drift_df = detect_drift(stored, expected)
    assert rows_of(
        drift_df, "record_id", "drift", "stored_measure", "expected_measure"
    ) == [
        ("2", "stale", 2, 5),
        ("3", "unsupported", 3, None),
        ("4", "missing", None, 4),
    ]
    plans = "\n".join(map(plan_of, [drift_df, *written_dfs]))
    shuffles = [line for line in plans.splitlines() if "hashpartitioning" in line]
    assert shuffles and not any("record_id" in line for line in shuffles)
    assert "product_key" not in plans
