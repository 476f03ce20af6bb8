"""Incremental model updates keep keys; drop-by-drop equals one batch; key drift."""

from __future__ import annotations

from pyspark.sql import functions as F

from starmold.plans import incremental, sales_model
from tests.oracle import assert_same_rows


def _tables(spark, tables_dir):
    files = spark.read.parquet(f"{tables_dir}/workbook_files.parquet")
    cells = spark.read.parquet(f"{tables_dir}/sheet_cells.parquet")
    raw = spark.read.parquet(f"{tables_dir}/invoice_rows.parquet")
    return files, cells, raw


def test_model_transform_publishes_the_fact(spark, small_dir):
    assert_same_rows(incremental.model_transform(spark, small_dir), small_dir, sales_model.SALES_FACT_SQL)


def test_key_drift_only_reports_changed_ids(spark, medium_dir):
    drift = incremental.key_drift_after_reload(spark, medium_dir)
    assert drift.filter(F.col("old_id") == F.col("new_id")).count() == 0
    assert set(r[0] for r in drift.select("dimension").distinct().collect()) <= {
        "region", "state", "city", "product", "sales_method"}


def _rows(spark, rows, with_drop=False):
    # Made-up raw rows: (source_row, region, state, city); other columns fixed.
    cols = ("retailer string, retailer_id string, invoice_date date, region string, state string, city string, "
            "product string, price_per_unit int, units_sold int, total_sales int, operating_profit int, "
            "operating_margin double, sales_method string, source_file string, source_row int")
    data = [("R", "1", None, region, state, city, "P", 1, 1, 1, 1, 0.1, "Online", "book.xlsx", row)
            for row, region, state, city in rows]
    df = spark.createDataFrame(data, cols)
    if with_drop:
        df = df.withColumn("dropped_at", F.to_timestamp(F.lit("2024-01-01 00:00:00"))).withColumn(
            "file_id", F.lit(7).cast("long"))
    return df


def test_key_drift_when_a_state_gains_a_region(spark):
    old = _rows(spark, [(1, "R1", "S", "C1"), (2, "R1", "S", "C2"), (3, "R2", "T", "C3")])
    new = _rows(spark, [(1, "R2", "S", "C4")], with_drop=True)
    drift = {tuple(r) for r in incremental.key_drift_of(old, new).collect()}
    # Cities of S fan out over both S rows in the rebuild, shifting later city keys.
    assert drift == {("city", "C2 | S | R1", 2, 3), ("city", "C3 | T | R2", 3, 5)}
