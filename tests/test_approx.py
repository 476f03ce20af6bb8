"""Approximate measures checked against exact answers within their stated tolerances."""

from __future__ import annotations

import math
from collections import defaultdict

from starmold.plans import approx
from starmold.plans.publish import Warehouse
from tests.oracle import assert_same_rows, duckdb_rows


def test_heavy_cities_equal_exact(spark, odd_dir):
    assert_same_rows(approx.approx_heavy_cities(spark, odd_dir), odd_dir, approx.APPROX_HEAVY_CITIES_EXACT_SQL)


def test_distinct_products_within_tolerance(spark, medium_dir):
    got = {(r.year, r.month): r.products for r in approx.approx_distinct_products_by_month(spark, medium_dir).collect()}
    _, rows = duckdb_rows(medium_dir, approx.APPROX_DISTINCT_PRODUCTS_BY_MONTH_EXACT_SQL)
    assert len(got) == len(rows)
    for year, month, exact in rows:
        est = got[(year, month)]
        if exact < 100:
            assert est == exact
        else:
            assert abs(est - exact) <= round(0.05 * exact)


def test_quantiles_rank_within_one_percent(spark, odd_dir):
    out = {r.product_name: r for r in approx.approx_units_quantiles(spark, odd_dir).collect()}
    _, rows = duckdb_rows(odd_dir, "SELECT product, units_sold FROM invoice_rows WHERE units_sold IS NOT NULL")
    groups = defaultdict(list)
    for product, units in rows:
        groups[product].append(units)
    assert set(groups) == set(out)
    for product, values in groups.items():
        values.sort()
        n = len(values)
        row = out[product]
        assert row.rows == n
        for q, got in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = math.ceil(q * n)
            lo = values.index(got) + 1
            hi = n - values[::-1].index(got)
            slack = 0.01 * n
            assert lo - slack <= target <= hi + slack, (product, q, got, target, lo, hi)


def test_sample_is_about_one_percent(spark, medium_dir):
    out = approx.sampled_revenue_by_region(spark, medium_dir)
    sampled = sum(r.sample_rows for r in out.collect())
    n = spark.read.parquet(f"{medium_dir}/invoice_rows.parquet").count()
    sd = math.sqrt(n * 0.01 * 0.99)
    assert abs(sampled - 0.01 * n) <= 6 * sd


def test_distinct_products_sketch_and_exact_branches(spark):
    import datetime as dt

    from pyspark.sql import functions as F

    # Made-up rows: 3,000 distinct products in January (sketch), 40 in February (exact), NULL dates.
    big = spark.range(0, 9000).select(
        F.lit(dt.date(2024, 1, 10)).alias("invoice_date"), F.concat(F.lit("P"), (F.col("id") % 3000).cast("string")).alias("product"))
    small = spark.range(0, 400).select(
        F.lit(dt.date(2024, 2, 10)).alias("invoice_date"), F.concat(F.lit("Q"), (F.col("id") % 40).cast("string")).alias("product"))
    none = spark.range(0, 5).select(F.lit(None).cast("date").alias("invoice_date"), F.lit("R").alias("product"))
    got = {(r.year, r.month): r.products
           for r in approx.approx_distinct_products_by_month_of(big.unionByName(small).unionByName(none)).collect()}
    assert abs(got[(2024, 1)] - 3000) <= round(0.05 * 3000)
    assert got[(2024, 2)] == 40 and got[(None, None)] == 1


def test_points_of_every_period_are_close(spark, medium_dir):
    got = approx.distribution_points_by_period(spark, medium_dir).toPandas()
    rows = spark.read.parquet(f"{medium_dir}/invoice_rows.parquet").toPandas().dropna(subset=["invoice_date"])
    rows["month"] = rows.invoice_date.map(lambda d: d.replace(day=1))
    months = sorted(rows.month.unique())
    assert len(got) == len(months) * (len(months) + 1) // 2
    for r in got.iloc[:: 37].itertuples():
        own = rows[(rows.month >= r.from_month) & (rows.month <= r.to_month)]
        exact = len(own[list(approx.POINT_COLUMNS)].drop_duplicates())
        assert r.rows == len(own) and abs(r.points - exact) <= max(2, 0.05 * exact)


def test_stored_months_are_left_alone(spark, small_dir, scratch_dir):
    raw = spark.read.parquet(f"{small_dir}/invoice_rows.parquet")
    warehouse = Warehouse(scratch_dir)
    first = approx.summarise_months(spark, warehouse, raw.filter("invoice_date < '2022-01-01'"))
    before = warehouse.read(spark, "processed", approx.MONTHLY_POINTS).inputFiles()
    second = approx.summarise_months(spark, warehouse, raw)
    after = warehouse.read(spark, "processed", approx.MONTHLY_POINTS)
    assert first > 0 and second > 0 and set(before) < set(after.inputFiles()) and approx.summarise_months(spark, warehouse, raw) == 0
    assert after.count() == first + second == raw.selectExpr("trunc(invoice_date, 'month')").dropna().distinct().count()
