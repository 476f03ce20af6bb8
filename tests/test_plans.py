"""Physical plans: model and measures stay in the JVM and never window over one partition."""

from __future__ import annotations

import pytest

from starmold.plans import dashboard, sales_model

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonUDF")

QUERIES = [
    (sales_model, "sales_fact"), (sales_model, "fact_full_path_lookup"), (dashboard, "sales_by_region"),
    (dashboard, "revenue_by_state"), (dashboard, "top_products_per_region"),
    (dashboard, "running_revenue_by_month"), (dashboard, "revenue_rollup_geography"),
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name", QUERIES)
def test_no_python_and_no_single_partition_window(spark, small_dir, module, name):
    plan = _plan(getattr(module, name)(spark, small_dir))
    assert not any(node in plan for node in PYTHON_NODES), name
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Window [" in line:
            assert "SinglePartition" not in "\n".join(lines[i:i + 4]), (name, line)


def test_fact_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(dashboard.sales_by_region(spark, small_dir))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "invoice_rows" in line]
    assert scans
    for line in scans:
        assert "promo_code" not in line and "operating_margin" not in line


def test_missing_table_folder_fails(spark, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND|does not exist"):
        dashboard.orders_total(spark, str(tmp_path / "nowhere")).collect()
