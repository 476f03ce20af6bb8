"""Sales model: golden rows, fan-out, ids independent of partitioning, reference SQL."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starmold.functions.conform import to_int32
from starmold.plans import dashboard, sales_model
from starmold.plans.sales_model import RAW_SCHEMA, build_model
from tests.oracle import assert_same_rows

RAW_DDL = ", ".join(f"{c} {t}" for c, t in RAW_SCHEMA)

# Made-up sales rows covering NULL members, a city name in two states, a price
# change, a NULL first price, a shared retailer id, a repeated row, case
# variants, halves to round and ties. Columns: pos, retailer, retailer_id,
# date, region, state, city, product, price, units, sales, profit, margin, method.
GOLDEN = [
    (1, "Acme", "100", "2020-01-01", "Northeast", "Maine", "Portland", "Shoes", 50, 10, 500, 250.5, 0.5, "Online"),
    (2, "Acme", "100", "2020-01-15", "West", "Oregon", "Portland", "Shoes", 60, 5, 300, 90.4, 0.3, "Outlet"),
    (3, "Bolt", "100", "2020-02-01", "West", "Oregon", "Salem", "Socks", None, 20, 100, -2.5, -0.025, "Online"),
    (4, "Acme", "200", "2021-01-01", None, None, None, "Socks", 5, None, None, None, None, None),
    (5, "Acme", "100", "2020-01-01", "Northeast", "Maine", "Portland", "Shoes", 50, 10, 500, 250.5, 0.5, "Online"),
    (6, "Cove", "300", "2021-01-20", "West", "Oregon", "Salem", "shoes", 40, 2, 80, 8, 0.1, "In-store"),
    (7, "Cove", "300", "2021-02-10", "West", "Oregon", "Salem", "Caps", 12.5, 4, 50, 10, 0.2, "Outlet"),
    (8, "Cove", "300", "2021-02-11", "Northeast", "Maine", "Bangor", "Bags", 25, 2, 50, 5, 0.1, "Outlet"),
    (9, "Cove", "300", "2021-02-12", "West", "Oregon", "Salem", "Tents", 2000, 1, 2000, 400, 0.2, "In-store"),
]


def _raw(spark, rows):
    src = spark.createDataFrame(
        [(str(r[0]),) + r[1:8] + tuple(None if v is None else float(v) for v in r[8:13]) + r[13:]
         for r in rows],
        "pos string, retailer string, retailer_id string, d string, region string, state string, "
        "city string, product string, price double, units double, sales double, profit double, "
        "margin double, method string",
    )
    return src.select(
        "retailer", "retailer_id", F.to_date("d").alias("invoice_date"), "region", "state", "city",
        "product", to_int32(F.col("price")).alias("price_per_unit"),
        to_int32(F.col("units")).alias("units_sold"), to_int32(F.col("sales")).alias("total_sales"),
        to_int32(F.col("profit")).alias("operating_profit"), F.col("margin").alias("operating_margin"),
        F.col("method").alias("sales_method"), F.lit(None).cast("string").alias("promo_code"),
        F.lit("book.xlsx").alias("source_file"), F.col("pos").cast("int").alias("source_row"),
    )


def _tuples(df, order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_golden_dimensions(spark):
    model = build_model(_raw(spark, GOLDEN))
    assert sorted(_tuples(model.retailer, ["retailer_id", "retailer_name"])) == [
        ("100", "Acme"), ("100", "Bolt"), ("200", "Acme"), ("300", "Cove")]
    assert _tuples(model.region, ["region_id"]) == [("Northeast", 1), ("West", 2), (None, 3)]
    assert _tuples(model.state, ["state_id"]) == [("Maine", 1, 1), ("Oregon", 2, 2), (None, 3, 3)]
    assert _tuples(model.city, ["city_id"]) == [
        ("Portland", 1, 1), ("Portland", 2, 2), ("Salem", 2, 3), (None, 3, 4), ("Bangor", 1, 5)]
    assert _tuples(model.product, ["product_id"]) == [
        ("Shoes", 50, 1), ("Socks", None, 2), ("shoes", 40, 3), ("Caps", 13, 4), ("Bags", 25, 5),
        ("Tents", 2000, 6)]
    assert _tuples(model.sales_method, ["sales_method_id"]) == [
        ("Online", 1), ("Outlet", 2), (None, 3), ("In-store", 4)]


def test_golden_fact(spark):
    fact = build_model(_raw(spark, GOLDEN)).fact
    assert fact.columns == sales_model.FACT_COLUMNS
    d = dt.date
    assert _tuples(fact, ["transaction_id"]) == [
        (1, "100", d(2020, 1, 1), 1, 1, 10, 500, 251, 0.5, 1, 1),
        (2, "100", d(2020, 1, 15), 2, 1, 5, 300, 90, 0.3, 2, 2),
        (3, "100", d(2020, 2, 1), 3, 2, 20, 100, -3, -0.025, 1, 2),
        (4, "200", d(2021, 1, 1), 4, 2, None, None, None, None, 3, 3),
        (5, "100", d(2020, 1, 1), 1, 1, 10, 500, 251, 0.5, 1, 1),
        (6, "300", d(2021, 1, 20), 3, 3, 2, 80, 8, 0.1, 4, 2),
        (7, "300", d(2021, 2, 10), 3, 4, 4, 50, 10, 0.2, 2, 2),
        (8, "300", d(2021, 2, 11), 5, 5, 2, 50, 5, 0.1, 2, 1),
        (9, "300", d(2021, 2, 12), 3, 6, 1, 2000, 400, 0.2, 4, 2),
    ]


def test_golden_dashboard(spark):
    model = build_model(_raw(spark, GOLDEN), numbered=False)
    assert dashboard.orders_total_of(model).first()[0] == 9
    assert dashboard.revenue_total_of(model).first()[0] == 3580
    assert dashboard.avg_units_sold_of(model).first()[0] == pytest.approx(6.75)
    assert tuple(dashboard.best_sales_method_of(model).first()) == ("Online", 3)
    assert tuple(dashboard.dashboard_metrics_of(model).first()) == (9, 3580, pytest.approx(6.75), "Online", 3)
    assert [tuple(r) for r in dashboard.revenue_by_month_of(model).collect()] == [
        (2020, 1, 1300), (2020, 2, 100), (2021, 1, 80), (2021, 2, 2100)]
    assert sorted(dashboard.sales_by_region_of(model).collect(), key=lambda r: str(r[0])) == sorted(
        [("West", 2530), ("Northeast", 1050), (None, None)], key=lambda r: str(r[0]))
    assert [tuple(r) for r in dashboard.top_products_by_sales_of(model).collect()] == [
        ("Tents", 2000), ("Shoes", 1300), ("Socks", 100), ("shoes", 80), ("Bags", 50)]
    by_name = dashboard.revenue_by_retailer_name_of(model)
    assert by_name.agg(F.sum("orders"), F.sum("revenue")).first() == (13, 4980)


FANOUT = [
    (1, "R", "1", "2020-01-01", "Midwest", "Missouri", "Kansas City", "P", 1, 1, 10, 1, 0.1, "Online"),
    (2, "R", "1", "2020-01-01", "South", "Missouri", "St. Louis", "P", 1, 1, 20, 1, 0.1, "Online"),
    (3, "R", "1", "2020-01-01", "West", "Oregon", "Salem", "P", 1, 1, 40, 1, 0.1, "Online"),
]


def test_state_in_two_regions_fans_out(spark):
    model = build_model(_raw(spark, FANOUT))
    assert _tuples(model.state, ["state_id"]) == [("Missouri", 1, 1), ("Missouri", 2, 2), ("Oregon", 3, 3)]
    assert _tuples(model.city, ["city_id"]) == [
        ("Kansas City", 1, 1), ("Kansas City", 2, 2), ("St. Louis", 1, 3), ("St. Louis", 2, 4), ("Salem", 3, 5)]
    fact = model.fact.select("transaction_id", "city_id", "region_id", "total_sales")
    assert _tuples(fact, ["transaction_id"]) == [
        (1, 1, 1, 10), (2, 2, 2, 10), (3, 3, 1, 20), (4, 4, 2, 20), (5, 5, 3, 40)]


def test_full_path_lookup_keeps_one_row_per_raw_row(spark):
    fact = build_model(_raw(spark, FANOUT), full_path=True).fact
    assert fact.count() == 3
    assert fact.agg(F.sum("total_sales")).first()[0] == 70
    assert _tuples(fact.select("transaction_id"), ["transaction_id"]) == [(1,), (2,), (3,)]


def test_ids_do_not_depend_on_partitioning(spark, small_dir):
    raw = spark.read.parquet(f"{small_dir}/invoice_rows.parquet")
    a = build_model(raw).fact
    b = build_model(raw.repartition(13, "product").sortWithinPartitions("city")).fact
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    ids = a.agg(F.min("transaction_id"), F.max("transaction_id"), F.count_distinct("transaction_id"),
                F.count(F.lit(1))).first()
    assert ids[0] == 1 and ids[1] == ids[2] == ids[3]


def test_missing_column_fails_before_work(spark):
    raw = _raw(spark, GOLDEN).drop("city")
    with pytest.raises(ValueError, match="city"):
        build_model(raw)


MODEL_QUERIES = [
    "region_dimension", "state_dimension", "city_dimension", "product_dimension",
    "sales_method_dimension", "retailer_dimension", "sales_fact", "fact_full_path_lookup",
]


@pytest.mark.parametrize("name", MODEL_QUERIES)
def test_model_tables_match_reference_sql(spark, odd_dir, name):
    df = getattr(sales_model, name)(spark, odd_dir)
    assert_same_rows(df, odd_dir, getattr(sales_model, name.upper() + "_SQL"))
