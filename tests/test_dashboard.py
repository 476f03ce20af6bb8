"""Dashboard metrics and breakdowns against their reference SQL on tables with odd rows."""

from __future__ import annotations

import pytest

from starmold.plans import dashboard
from tests.oracle import assert_same_rows

ORDERED = {"revenue_by_month", "top_products_by_sales"}

QUERIES = [
    "orders_total", "revenue_total", "avg_units_sold", "best_sales_method", "dashboard_metrics",
    "revenue_by_month", "sales_by_region", "top_products_by_sales", "revenue_by_state",
    "revenue_by_city", "revenue_by_retailer", "revenue_by_retailer_name",
    "monthly_revenue_by_method", "top_products_per_region", "revenue_yoy_by_month",
    "running_revenue_by_month", "margin_by_product", "revenue_rollup_geography",
    "units_by_product_month",
]


@pytest.mark.parametrize("name", QUERIES)
def test_matches_reference_sql(spark, odd_dir, name):
    df = getattr(dashboard, name)(spark, odd_dir)
    assert_same_rows(df, odd_dir, getattr(dashboard, name.upper() + "_SQL"), ordered=name in ORDERED)


def test_rollup_levels_are_told_apart(spark, small_dir):
    df = dashboard.revenue_rollup_geography(spark, small_dir)
    levels = {r["level"]: r["n"] for r in df.groupBy("level").count().withColumnRenamed("count", "n").collect()}
    assert levels["total"] == 1
    total = df.filter("level = 'total'").first()
    assert total["orders"] == dashboard.orders_total(spark, small_dir).first()["orders"]
