"""Shop jobs against plain SQL, on the small tables and on the odd rows."""

import pytest

from tributary.plans import sql_statement, shop
from tests.compare import assert_same

SHOP = ["table_row_counts", "distinct_products_per_day", "sales_per_day", "average_revenue",
        "all_pairs_revenue", "sales_with_products", "revenue_per_day", "sales_without_product",
        "sales_per_seller", "sales_overview_report", "seller_daily_target_attainment",
        "late_sales_report"]


@pytest.mark.parametrize("name", SHOP)
def test_shop_matches_sql(spark, small_dir, odd_dir, name):
    for d in (small_dir, odd_dir):
        assert_same(getattr(shop, name)(spark, d), d, sql_statement(name))


def test_average_revenue_small_value(spark, small_dir):
    assert shop.average_revenue(spark, small_dir).collect()[0][0] is not None


def test_approx_distinct_within_five_percent(spark, odd_dir, small_dir):
    for d in (small_dir, odd_dir):
        exact = {r[0]: r[1] for r in shop.distinct_products_per_day(spark, d).collect()}
        approx = {r[0]: r[1] for r in shop.approx_distinct_products_per_day(spark, d).collect()}
        assert exact.keys() == approx.keys()
        for k, v in exact.items():
            assert (approx[k] == 0) == (v == 0)
            assert abs(approx[k] - v) <= 0.05 * v
