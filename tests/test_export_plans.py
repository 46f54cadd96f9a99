"""Tests that the export shuffles order lines before joining the wide product columns."""

import re

from starforge.reports.export import FLAT_SALES, sales_star_export
from tests.support.compare import rows_of
from tests.support.plans import capture_write_plans
from tests.support.shop import Shop


def test_products_are_joined_after_users_and_sellers(spark, tmp_path, monkeypatch):
    plans = capture_write_plans(monkeypatch)
    export_df = sales_star_export(spark, Shop.with_one_of_each().write(tmp_path))
    assert rows_of(export_df, "product_name", "list_price", "tags") == [
        ("Text", 10, ["new"])
    ]
    join_keys_reversed = re.findall(r"Join \[([a-z_]+)#", plans[FLAT_SALES])
    assert join_keys_reversed[:4] == ["full_date", "product_id", "seller_id", "user_id"]
    assert join_keys_reversed.count("product_id") == 1
