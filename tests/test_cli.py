"""The command line runs a query and writes its result."""

from __future__ import annotations

from starmold.__main__ import main


def test_query_command_writes_result(spark, small_dir, tmp_path):
    out = str(tmp_path / "out")
    main(["query", "orders_total", "--tables", small_dir, "--out", out])
    written = spark.read.parquet(out).first()["orders"]
    expected = spark.read.parquet(f"{small_dir}/invoice_rows.parquet").count()
    assert written >= expected
