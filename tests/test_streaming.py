"""Streams over split input: restarts, batch boundaries and arrival order do not change results."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from starmold.streaming import arrival, raw_streams
from tests.oracle import assert_same_rows


def _split(df, folder: str, parts: list, name: str = "part") -> list[str]:
    """Write each filtered slice of ``df`` as its own Parquet file folder under ``folder``."""
    paths = []
    for i, cond in enumerate(parts):
        path = os.path.join(folder, f"{name}-{i:03d}")
        df.filter(cond).coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _landing(spark, tmp_path, df, parts, name):
    """Slices staged apart, then moved into the landing folder one by one by the caller."""
    staged = _split(df, str(tmp_path / "staged"), parts, name)
    landing = tmp_path / "landing"
    landing.mkdir()
    return staged, str(landing)


def _land(staged_path: str, landing: str) -> None:
    for f in os.listdir(staged_path):
        if f.endswith(".parquet"):
            os.rename(os.path.join(staged_path, f), os.path.join(landing, os.path.basename(staged_path) + ".parquet"))


def test_monthly_totals_survive_restart_and_any_order(spark, small_dir, tmp_path):
    raw = spark.read.parquet(f"{small_dir}/invoice_rows.parquet")
    # Slices in an order unrelated to source order.
    parts = [F.pmod(F.xxhash64("source_file", "source_row"), F.lit(5)) == k for k in (3, 0, 4, 1, 2)]
    staged, landing = _landing(spark, tmp_path, raw, parts, "rows")
    result, ckpt = str(tmp_path / "result"), str(tmp_path / "ckpt")
    for p in staged[:2]:
        _land(p, landing)
    raw_streams.run_monthly_totals(raw_streams.stream_folder(spark, landing, raw.schema, 1), result, ckpt)
    for p in staged[2:]:
        _land(p, landing)
    raw_streams.run_monthly_totals(raw_streams.stream_folder(spark, landing, raw.schema, 2), result, ckpt)
    assert_same_rows(spark.read.parquet(result), small_dir, raw_streams.STREAMING_REVENUE_BY_MONTH_SQL)


def test_dedup_keeps_first_in_source_order_across_batches(spark, small_dir, tmp_path):
    raw = spark.read.parquet(f"{small_dir}/invoice_rows.parquet")
    # Later source rows arrive first, so earlier copies must win on merge.
    order = F.dense_rank().over(Window.orderBy(F.col("source_file").desc(), F.col("source_row").desc()))
    ranked = raw.withColumn("_k", order)
    n = raw.count()
    parts = [(F.col("_k") > n * i // 4) & (F.col("_k") <= n * (i + 1) // 4) for i in range(4)]
    staged, landing = _landing(spark, tmp_path, ranked, parts, "rows")
    result, work = str(tmp_path / "result"), str(tmp_path / "work")
    for p in staged[:1]:
        _land(p, landing)
    def stream():
        return raw_streams.stream_folder(spark, landing, ranked.schema, 1).drop("_k")

    raw_streams.run_row_dedup(stream(), result, work)
    for p in staged[1:]:
        _land(p, landing)
    raw_streams.run_row_dedup(stream(), result, work)
    out = spark.read.parquet(result).drop(raw_streams.DEDUP_PARTITION)
    assert_same_rows(out.select(*raw.columns), small_dir, raw_streams.STREAMING_ROW_DEDUP_SQL)


def test_model_refresh_stream_equals_incremental_update(spark, medium_dir, tmp_path):
    from starmold.plans import incremental
    from starmold.plans.publish import Warehouse

    files = spark.read.parquet(f"{medium_dir}/workbook_files.parquet")
    cells = spark.read.parquet(f"{medium_dir}/sheet_cells.parquet")
    raw = spark.read.parquet(f"{medium_dir}/invoice_rows.parquet")
    ids = [r.file_id for r in files.orderBy("dropped_at", "file_id").select("file_id").collect()]
    staged, landing = _landing(spark, tmp_path, files, [F.col("file_id") == i for i in ids], "drop")
    wh = Warehouse(str(tmp_path / "wh"))
    arrival.publish_base_for_stream(spark, raw, wh)
    ckpt = str(tmp_path / "ckpt")
    for p in staged[:1]:
        _land(p, landing)
    arrival.run_model_refresh(raw_streams.stream_folder(spark, landing, files.schema, 1), cells, wh, ckpt)
    for p in staged[1:]:
        _land(p, landing)
    arrival.run_model_refresh(raw_streams.stream_folder(spark, landing, files.schema, 1), cells, wh, ckpt)
    streamed = spark.read.parquet(wh.path("processed", "sales_transaction")).drop("batch")
    expected = incremental.incremental_model_update(spark, medium_dir)
    assert streamed.exceptAll(expected).count() == 0 and expected.exceptAll(streamed).count() == 0


def test_watermark_drops_rows_older_than_it(spark, tmp_path):
    import datetime as dt

    schema = "invoice_date date, total_sales int"
    # Made-up rows in three arrivals: June, then a January row (late) with July 1st, then December.
    batches = [
        [(dt.date(2024, 6, d), 10) for d in range(1, 31)],
        [(dt.date(2024, 1, 15), 999), (dt.date(2024, 7, 1), 20)],
        [(dt.date(2024, 12, 31), 30)],
    ]
    landing = tmp_path / "landing"
    landing.mkdir()
    for i, rows in enumerate(batches):
        staged = str(tmp_path / f"staged-{i}")
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(staged)
        _land(staged, str(landing))
    out_dir = str(tmp_path / "daily")
    stream = raw_streams.stream_folder(spark, str(landing), spark.createDataFrame([], schema).schema, 1)
    arrival.run_daily_revenue(stream, out_dir, str(tmp_path / "ckpt"), delay_days=60)
    out = {r.invoice_date: (r.rows, r.revenue) for r in arrival.daily_revenue(spark, out_dir).collect()}
    assert dt.date(2024, 1, 15) not in out
    assert out[dt.date(2024, 6, 1)] == (1, 10) and out[dt.date(2024, 7, 1)] == (1, 20)
    assert len([d for d in out if d.month == 6]) == 30 and out[dt.date(2024, 12, 31)] == (1, 30)


def _tables_in_several_files(spark, tables: str, folder: str, *names: str) -> str:
    """Copies of the tables, each a folder of several Parquet files."""
    for name in names:
        spark.read.parquet(f"{tables}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_monthly_revenue_reads_a_table_of_several_files(spark, small_dir, scratch_dir):
    tables = _tables_in_several_files(spark, small_dir, scratch_dir, "invoice_rows")
    assert_same_rows(raw_streams.streaming_revenue_by_month(spark, tables), small_dir, raw_streams.STREAMING_REVENUE_BY_MONTH_SQL)


def test_dedup_reads_a_table_of_several_files(spark, small_dir, scratch_dir):
    tables = _tables_in_several_files(spark, small_dir, scratch_dir, "invoice_rows")
    assert_same_rows(raw_streams.streaming_row_dedup(spark, tables), small_dir, raw_streams.STREAMING_ROW_DEDUP_SQL)


def test_daily_revenue_reads_tables_of_several_files(spark, small_dir, scratch_dir):
    tables = _tables_in_several_files(spark, small_dir, scratch_dir, "workbook_files", "sheet_cells")
    found = arrival.windowed_revenue_with_watermark(spark, tables).collect()
    assert found and sorted(found) == sorted(arrival.windowed_revenue_with_watermark(spark, small_dir).collect())
