"""Tests for the coupon index, which is recomputed only where new redemptions conflict with it."""

from datetime import datetime
from pathlib import Path

from starforge.plans.extract import CouponScan, scan_coupons
from starforge.plans.load import Loader
from starforge.plans.positions import Positions
from starforge.sources.polled import PolledSource
from starforge.sources.tables import ORDER_COUPONS
from starforge.warehouse.schema import COUPON_INDEX
from starforge.warehouse.store import Warehouse
from tests.support.compare import rows_of
from tests.support.shop import Shop


def ingest_and_verify_index(
    warehouse: Warehouse, source_dir: Path, *redemptions: tuple
) -> CouponScan:
    """Append a file of (order_id, coupon_id, code, poll day) records and scan it.

    Assert that the stored index matches the definitions rebuilt from the full history.
    """
    shop = Shop()
    for order_id, coupon_id, code, day in redemptions:
        fields = {
            "coupon": code and {"code": code},
            "polled_at": datetime(2026, 3, day),
        }
        shop.add(ORDER_COUPONS, order_id=order_id, coupon_id=coupon_id, **fields)
    with warehouse.start() as run:
        source = PolledSource(run.spark, shop.write(source_dir, f"part-{run.run_id}"))
        scan = scan_coupons(source, Positions(run.state), run.read(COUPON_INDEX))
        Loader(run).index_coupons(scan.unsaved)
    assert rows_of(warehouse.read(COUPON_INDEX)) == rows_of(source.coupons())
    return scan


def get_coupon_codes(scan: CouponScan) -> list[tuple]:
    return rows_of(scan.definitions.rows, "coupon_id", "code")


def test_redemptions_matching_the_index_skip_recomputation(warehouse, tmp_path):
    assert get_coupon_codes(
        ingest_and_verify_index(warehouse, tmp_path, (1, 1, "a", 2), (1, 2, None, 2))
    ) == [(1, "a")]
    scan = ingest_and_verify_index(
        warehouse, tmp_path, (2, 1, "a", 3), (3, 1, "a", 1), (2, 2, None, 3)
    )
    assert get_coupon_codes(scan) == [] and scan.unsaved is None


def test_handles_new_late_and_removed_definitions(warehouse, tmp_path):
    ingest_and_verify_index(warehouse, tmp_path, (1, 1, "a", 2), (1, 2, "b", 2))
    rename_scan = ingest_and_verify_index(
        warehouse, tmp_path, (2, 1, "new", 4), (2, 3, "c", 4)
    )
    assert get_coupon_codes(rename_scan) == [(1, "new"), (2, "b"), (3, "c")]
    assert (
        get_coupon_codes(
            ingest_and_verify_index(warehouse, tmp_path, (3, 1, "late", 3))
        )
        == []
    )
    removal_scan = ingest_and_verify_index(
        warehouse, tmp_path, (2, 1, None, 6), (2, 3, None, 6)
    )
    assert get_coupon_codes(removal_scan) == [(1, "late"), (2, "b")]
    assert (
        get_coupon_codes(
            ingest_and_verify_index(warehouse, tmp_path, (2, 3, "outdated", 5))
        )
        == []
    )


def test_only_definition_can_be_removed_and_restored(warehouse, tmp_path):
    ingest_and_verify_index(warehouse, tmp_path, (1, 1, "a", 1))
    assert (
        get_coupon_codes(ingest_and_verify_index(warehouse, tmp_path, (1, 1, None, 2)))
        == []
    )
    assert get_coupon_codes(
        ingest_and_verify_index(warehouse, tmp_path, (1, 1, "a", 3))
    ) == [(1, "a")]
