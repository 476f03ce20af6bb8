"""Workbook loading, rejection and catalogues against reference SQL and direct checks."""

from __future__ import annotations

import os

import pytest


def test_catalog_publish_repoints_tables(spark, small_dir, scratch_dir):
    from starmold.plans.publish import publish_catalog
    from starmold.plans.sales_model import MODEL_TABLES, build_model

    raw = spark.read.parquet(f"{small_dir}/invoice_rows.parquet")
    model = build_model(raw)
    first = publish_catalog(spark, "processed_test", model.tables(), list(MODEL_TABLES), scratch_dir)
    n = spark.table("processed_test.sales_transaction").count()
    assert n == spark.read.parquet(first["sales_transaction"]).count()
    assert {t.name for t in spark.catalog.listTables("processed_test")} == set(MODEL_TABLES)
    smaller = build_model(raw.filter("source_row % 2 = 0"))
    second = publish_catalog(spark, "processed_test", smaller.tables(), list(MODEL_TABLES), scratch_dir)
    assert second["sales_transaction"] != first["sales_transaction"]
    assert spark.table("processed_test.sales_transaction").count() == smaller.fact.count() < n
    assert spark.read.parquet(first["sales_transaction"]).count() == n


def test_scan_keeps_first_column_of_a_repeated_header(spark):
    from starmold.sources.workbook_cells import scan_workbooks

    # Made-up cells: header "Region" twice, a number, a date serial, a styled-empty cell and a blank row.
    files = spark.createDataFrame([(1, False)], "file_id bigint, date1904 boolean")
    cells = spark.createDataFrame([
        (1, 1, 1, 1, "s", "Region", None), (1, 1, 1, 2, "s", "Region", None), (1, 1, 1, 3, "s", "Units", None),
        (1, 1, 1, 4, "s", "Day", None),
        (1, 1, 2, 1, "s", "West", None), (1, 1, 2, 2, "s", "East", None), (1, 1, 2, 3, "n", None, 4.0),
        (1, 1, 2, 4, "d", None, 43985.0),
        (1, 1, 4, 3, "n", None, 2.5), (1, 1, 5, 1, "z", None, None),
    ], "file_id bigint, sheet_no int, row_no int, col_no int, kind string, text string, number double")
    rows = {r.source_row: r.cells for r in scan_workbooks(files, cells).collect()}
    assert rows == {2: {"Region": "West", "Units": "4", "Day": "2020-06-03"}, 3: {}, 4: {"Units": "2.5"}}
