"""Test that a backfill does not broadcast fact tables, which would collect them on the driver."""

import re
from datetime import date, datetime

from starforge.operators.history import MIN_EFFECTIVE_DATE
from starforge.plans.backfill import backfill
from starforge.plans.star import StoredStar
from starforge.sources import tables
from starforge.sources.polled import PolledSource
from starforge.warehouse.schema import FACT_INVENTORY_DAILY, FACT_REVIEW
from tests.support.compare import rows_of
from tests.support.plans import capture_write_plans
from tests.support.shop import Shop


def test_reloaded_facts_are_not_broadcast(spark, tmp_path, warehouse, monkeypatch):
    facts = [FACT_INVENTORY_DAILY, FACT_REVIEW]
    shop = Shop.with_one_of_each().add(tables.PRODUCTS, polled_at=datetime(2026, 2, 23))
    source = PolledSource(spark, shop.write(tmp_path))
    backfill(source, warehouse, facts)
    late_update = {
        "current_price": 12,
        "stock_quantity": -1,
        "polled_at": datetime(2026, 2, 22),
    }
    Shop().add(tables.PRODUCTS, **late_update).write(tmp_path, "late")
    plans = capture_write_plans(monkeypatch)
    star = StoredStar(backfill(source, warehouse, facts))

    assert rows_of(star.fact(FACT_INVENTORY_DAILY, "date_key", "effective_from")) == [
        (20260220, MIN_EFFECTIVE_DATE),
        (20260221, MIN_EFFECTIVE_DATE),
        (20260222, date(2026, 2, 22)),
        (20260223, date(2026, 2, 23)),
    ]
    for fact, join_key in zip(facts, ["_owner", "review_id"]):
        anti_joins = re.findall(
            rf"(\w+Join) .*, \[{join_key}#\w+\], LeftAnti", plans[fact]
        )
        assert set(anti_joins) == {"SortMergeJoin"}
