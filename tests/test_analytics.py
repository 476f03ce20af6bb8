"""Anomaly scores and forecasts on series the test builds, where the answer is known."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from starmold.plans import analytics


def test_linear_series_is_extrapolated(spark):
    # Made-up monthly revenue growing by 10 per month from 100, in one region.
    rows = []
    for i in range(36):
        year, month = 2020 + i // 12, i % 12 + 1
        rows.append((1, dt.date(year, month, 15), 100 + 10 * i))
    fact = spark.createDataFrame(rows, "region_id int, invoice_date date, total_sales int")
    region = spark.createDataFrame([(1, "West")], "region_id int, region_name string")
    out = [tuple(r) for r in analytics.monthly_revenue_forecast_of(fact, region).orderBy("year", "month").collect()]
    assert out == [("West", 2023, 1, 460), ("West", 2023, 2, 470), ("West", 2023, 3, 480)]


def test_planted_outlier_scores_highest(spark):
    # Made-up rows of one product with steady values and one row of 100x the units and sales.
    rows = [("f", i, "Tent", 100, 2 + i % 3, 200 + 100 * (i % 3), 0.2 + 0.01 * (i % 5)) for i in range(2, 60)]
    rows.append(("f", 60, "Tent", 100, 300, 30000, 0.2))
    raw = spark.createDataFrame(rows, "source_file string, source_row int, product string, price_per_unit int, "
                                      "units_sold int, total_sales int, operating_margin double")
    scored = analytics.row_anomaly_scores_of(raw)
    assert scored.count() == len(rows)
    top = scored.orderBy(F.col("score").desc_nulls_last()).first()
    assert top.source_row == 60 and top.z_price_per_unit is None


def _sales_rows(spark, rows):
    cols = ("retailer string, product string, sales_method string, region string, price_per_unit int, "
            "operating_margin double, source_file string, source_row int")
    return spark.createDataFrame(rows, cols)


def test_segments_separate_distinct_mixes(spark):
    # Made-up retailers: A* sell tents online, B* sell caps in outlets.
    rows, n = [], 0
    for r in ("A1", "A2", "A3"):
        for _ in range(20):
            n += 1
            rows.append((r, "Tent", "Online", "West", 100, 0.2, "f", n))
    for r in ("B1", "B2", "B3"):
        for _ in range(20):
            n += 1
            rows.append((r, "Cap", "Outlet", "West", 10, 0.2, "f", n))
    seg = {r.retailer: r.segment for r in analytics.retailer_segments_of(_sales_rows(spark, rows), k=2).collect()}
    assert seg["A1"] == seg["A2"] == seg["A3"] != seg["B1"] == seg["B2"] == seg["B3"]


def test_margin_model_learns_and_flags_planted_error(spark):
    # Made-up rows: margin set by method (0.1 online, 0.3 outlet) plus small noise; one row is wrong.
    rows = []
    for i in range(400):
        method = "Online" if i % 2 else "Outlet"
        margin = (0.1 if method == "Online" else 0.3) + ((i % 7) - 3) * 0.002
        rows.append(("R", f"P{i % 5}", method, "West", 10 + i % 3, margin, "f", i))
    rows.append(("R", "P1", "Online", "West", 11, 0.9, "f", 999))
    out = {r.source_row: r for r in analytics.margin_model_of(_sales_rows(spark, rows)).collect()}
    assert out[999].flagged
    assert sum(r.flagged for r in out.values()) <= 5
    held = [abs(r.expected_margin - (0.1 if i % 2 else 0.3)) for i, r in out.items() if i != 999]
    assert max(held) < 0.02


def test_forecast_starts_after_the_common_last_month(spark):
    # Made-up sales: the East stops selling a year before the West does.
    rows = [(1, dt.date(2020 + i // 12, i % 12 + 1, 1), 100) for i in range(36)]
    rows += [(2, dt.date(2020 + i // 12, i % 12 + 1, 1), 100) for i in range(24)]
    fact = spark.createDataFrame(rows, "region_id int, invoice_date date, total_sales int")
    region = spark.createDataFrame([(1, "West"), (2, "East")], "region_id int, region_name string")
    out = analytics.monthly_revenue_forecast_of(fact, region).collect()
    assert {(r.region_name, r.year, r.month) for r in out} == {(n, 2023, m) for n in ("West", "East") for m in (1, 2, 3)}
    assert all(r.revenue_forecast < 100 for r in out if r.region_name == "East")


def test_segments_fold_spellings(spark):
    # Made-up retailer written in two ways, with two spellings of a method.
    rows = [("Acme", "Tent", "Online", "West", 1, 0.2, "f", n) for n in range(3)]
    rows += [("ACME ", "Cap", "online", "West", 1, 0.2, "f", 9), ("ACME ", "Cap", None, "West", 1, 0.2, "f", 10)]
    out = [tuple(r) for r in analytics.retailer_segments_of(_sales_rows(spark, rows)).select("retailer", "orders", "method_shares").collect()]
    assert out == [("Acme", 5, {"online": 0.8})]
