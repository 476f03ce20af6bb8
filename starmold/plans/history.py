"""The raw layer as it was at any time: rows of every workbook ever dropped, with their validity.

Two tables are kept, and both only grow. One has a row for every drop, with what a load makes of it
(loaded, or rejected with reasons); the other the typed rows of the loaded drops. A drop is valid
from its arrival until its path is dropped again. That end isn't stored but follows from the table
of drops, so nothing is rewritten when a workbook is sent again. Adding drops that are there already
changes nothing, and both tables become current together.

Comparisons between versions of a workbook, or between what was known at different times, first
reduce each drop to monthly sums.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmold.functions.conform import utc_date
from starmold.operators.intervals import join_in_force
from starmold.operators.sequence import broadcast_if_small, materialize
from starmold.plans.publish import Warehouse, publish_set
from starmold.plans.sales_model import RAW_COLUMNS
from starmold.plans.workbooks import SALES_SHEET, WORKBOOK_LOAD_CTES_SQL
from starmold.session import scratch_path
from starmold.sources.tables import read_table
from starmold.sources.workbook_cells import load_workbooks

HISTORY_ROWS, HISTORY_DROPS = "sales_history_rows", "sales_history_drops"


def _next_drop(column: str, ahead: int = 1) -> Column:
    """A column of the drop that follows at the same path (or, with -1, came before)."""
    return F.lead(column, ahead).over(Window.partitionBy("path").orderBy("dropped_at", "file_id"))


def add_to_history(spark: SparkSession, warehouse: Warehouse, files: DataFrame, cells: DataFrame) -> int:
    """Load the drops of ``files`` that the history doesn't hold yet, and return the number of rows added."""
    if HISTORY_DROPS in warehouse.current(spark, "raw").tables:
        files = files.join(warehouse.read(spark, "raw", HISTORY_DROPS).select("file_id"), "file_id", "left_anti")
    if files.isEmpty():
        return 0
    result = load_workbooks(files, cells, SALES_SHEET)
    tables = {HISTORY_ROWS: result.rows.select("file_id", *RAW_COLUMNS),
              HISTORY_DROPS: result.files.select("file_id", "path", "dropped_at", "status", "reasons", "rows")}
    return publish_set(spark, warehouse, "raw", tables, list(tables), add_as=uuid.uuid4().hex)[HISTORY_ROWS]


def drops_of(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Every drop with its outcome and validity: (file_id, path, status, reasons, rows, valid_from, valid_to)."""
    return warehouse.read(spark, "raw", HISTORY_DROPS).select(
        "file_id", "path", "status", "reasons", "rows", F.col("dropped_at").alias("valid_from"), _next_drop("dropped_at").alias("valid_to"))


def history_of(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """The rows of every loaded drop with their validity."""
    drops, count = materialize(drops_of(spark, warehouse).select("file_id", "valid_from", "valid_to"))
    return (warehouse.read(spark, "raw", HISTORY_ROWS).join(broadcast_if_small(drops, count), "file_id")
            .select("file_id", *RAW_COLUMNS, "valid_from", "valid_to"))


def rows_at(history: DataFrame, moment: Column) -> DataFrame:
    """The raw layer as it was at ``moment``."""
    valid = (F.col("valid_from") <= moment) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment))
    return history.filter(valid).select(*RAW_COLUMNS)


def _monthly(rows: DataFrame, *keys: str) -> DataFrame:
    """Rows and revenue by ``keys`` and month of invoice_date; rows without a date form one month."""
    return rows.groupBy(*keys, F.year("invoice_date").cast("int").alias("year"), F.month("invoice_date").cast("int").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum("total_sales"), F.lit(0)).cast("bigint").alias("revenue"))


def resend_revenue_changes_of(files: DataFrame, cells: DataFrame) -> DataFrame:
    """Per workbook sent again and month, rows and revenue before and after.

    Only paths with several drops are loaded. Each drop's monthly sums count as those after its own
    arrival and as those before the next drop's.
    """
    drops, count = materialize(files.select("file_id", "path", "dropped_at", "date1904").withColumns(
        {"before": _next_drop("file_id", -1), "next": _next_drop("file_id")}).filter("before IS NOT NULL OR next IS NOT NULL"))
    sums = _monthly(load_workbooks(drops, cells, SALES_SHEET).rows, "file_id").join(broadcast_if_small(drops, count), "file_id")
    nothing = F.lit(0).cast("bigint")
    after = sums.filter("before IS NOT NULL").select("file_id", "year", "month", nothing.alias("rows_before"), F.col("rows").alias("rows_after"),
                                                     nothing.alias("revenue_before"), F.col("revenue").alias("revenue_after"))
    before = sums.filter("next IS NOT NULL").select(F.col("next").alias("file_id"), "year", "month", F.col("rows").alias("rows_before"), nothing.alias("rows_after"),
                                                    F.col("revenue").alias("revenue_before"), nothing.alias("revenue_after"))
    both = after.unionByName(before).groupBy("file_id", "year", "month").agg(
        *(F.sum(c).alias(c) for c in ("rows_before", "rows_after", "revenue_before", "revenue_after")))
    named = broadcast_if_small(drops.select("file_id", F.col("before").alias("replaced_file_id"), "path"), count)
    return both.join(named, "file_id").select("file_id", "replaced_file_id", "path", "year", "month", "rows_before", "rows_after", "revenue_before",
                                              "revenue_after", (F.col("revenue_after") - F.col("revenue_before")).alias("change"))


def _month_after(moment: Column) -> Column:
    """The first day of a month that follows ``moment`` in UTC."""
    return F.add_months(F.trunc(utc_date(moment), "month"), 1)


def revenue_as_known_of(history: DataFrame, files: DataFrame) -> DataFrame:
    """Per sales month and later month-end, the rows and revenue known by then.

    A drop's sums are added at the month-end after its arrival and taken off at the one after it was
    replaced. Running totals of these changes give each month-end, so no raw layer is rebuilt.
    """
    first, last = files.agg(F.min(_month_after(F.col("dropped_at"))), F.max(_month_after(F.col("dropped_at")))).first()
    drops = _monthly(history.withColumns({"come": _month_after(F.col("valid_from")), "gone": _month_after(F.col("valid_to"))}), "come", "gone")
    changes = drops.select("year", "month", F.explode(F.array(
        F.struct(F.col("come").alias("as_of"), F.col("rows").alias("rows"), F.col("revenue").alias("change")),
        F.struct(F.col("gone").alias("as_of"), (-F.col("rows")).alias("rows"), (-F.col("revenue")).alias("change")))).alias("own"))
    changes = changes.select("year", "month", "own.*").filter(F.col("as_of").isNotNull()).groupBy("year", "month", "as_of").agg(
        F.sum("rows").alias("rows"), F.sum("change").alias("change"))
    changes, _ = materialize(changes)
    # From the first month-end with a known row on, every month-end has its row.
    ends = F.explode(F.sequence(F.col("first"), F.lit(last).cast("date"), F.expr("INTERVAL 1 MONTH")))
    grid = changes.filter("rows != 0").groupBy("year", "month").agg(F.min("as_of").alias("first")).select("year", "month", ends.alias("as_of"))
    same = [F.col(f"g.{c}").eqNullSafe(F.col(f"c.{c}")) for c in ("year", "month", "as_of")]
    upto = Window.partitionBy("year", "month").orderBy("as_of").rowsBetween(Window.unboundedPreceding, 0)
    filled = grid.alias("g").join(changes.alias("c"), same, "left").select("g.year", "g.month", "g.as_of", *(F.coalesce(f"c.{c}", F.lit(0)).alias(c) for c in ("rows", "change")))
    return filled.select("year", "month", "as_of", F.sum("rows").over(upto).alias("rows"), F.sum("change").over(upto).alias("revenue"), "change")


def version_at_closing_of(spark: SparkSession, warehouse: Warehouse, months: int = 1) -> DataFrame:
    """Per current row, the workbook version that was valid when the books of its month were closed.

    They close ``months`` months after the invoice month ends, at 00:00 UTC. closed_file_id is NULL if
    the workbook hadn't landed by then, and differs from file_id if it was sent again later.
    """
    drops = drops_of(spark, warehouse).select(F.col("path").alias("source_file"), F.col("file_id").alias("closed_file_id"), "valid_from", "valid_to")
    closing = F.add_months(F.trunc("invoice_date", "month"), 1 + months)
    rows = history_of(spark, warehouse).filter("valid_to IS NULL").select(
        "source_file", "source_row", "file_id", "invoice_date", closing.alias("closing_date"),
        F.timestamp_seconds(F.unix_date(closing).cast("bigint") * 86400).alias("closing_at"))
    return join_in_force(rows, drops, ["source_file"], "closing_at", "valid_from", "valid_to").select(
        "source_file", "source_row", "file_id", "invoice_date", "closing_date", "closed_file_id")


# Queries over a tables folder ------------------------------------------------

def _kept_history(spark: SparkSession, tables_dir: str) -> Warehouse:
    warehouse = Warehouse(scratch_path(spark, "warehouse"))
    add_to_history(spark, warehouse, read_table(spark, tables_dir, "workbook_files"), read_table(spark, tables_dir, "sheet_cells"))
    return warehouse


def raw_audit_trail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of every workbook ever dropped, with the time for which they were the current ones."""
    return history_of(spark, _kept_history(spark, tables_dir))


def resend_revenue_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each workbook sent again changed the revenue reported before, by month."""
    return resend_revenue_changes_of(read_table(spark, tables_dir, "workbook_files"), read_table(spark, tables_dir, "sheet_cells"))


def revenue_as_known(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What revenue of each sales month was known at every later month-end."""
    return revenue_as_known_of(raw_audit_trail(spark, tables_dir), read_table(spark, tables_dir, "workbook_files"))


def version_at_closing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The workbook version on which each row's month was closed, to find months that changed afterwards."""
    return version_at_closing_of(spark, _kept_history(spark, tables_dir))


# Reference statements (DuckDB dialect): the load's, over every drop instead of the current ones -----------

_CURRENT = "\n  QUALIFY ROW_NUMBER() OVER (PARTITION BY path ORDER BY dropped_at DESC, file_id DESC) = 1"
assert _CURRENT in WORKBOOK_LOAD_CTES_SQL
_EVERY_DROP = (WORKBOOK_LOAD_CTES_SQL.replace(_CURRENT, "", 1)
               .replace("f.path AS source_file,", "f.file_id, f.path AS source_file,").replace("GROUP BY f.path, f.row_no", "GROUP BY f.file_id, f.path, f.row_no"))
_HISTORY = _EVERY_DROP.rstrip() + f""",
spans AS (
  SELECT file_id, path, dropped_at AS valid_from, LEAD(dropped_at) OVER w AS valid_to, LAG(file_id) OVER w AS before
  FROM workbook_files WINDOW w AS (PARTITION BY path ORDER BY dropped_at, file_id)),
history AS (
  SELECT l.file_id, {", ".join("l." + c for c in RAW_COLUMNS)}, s.valid_from, s.valid_to FROM load_rows l JOIN spans s USING (file_id))"""
RAW_AUDIT_TRAIL_SQL = _HISTORY + " SELECT * FROM history"
RESEND_REVENUE_CHANGES_SQL = _HISTORY + """,
sums AS (
  SELECT file_id, year(invoice_date)::INT AS year, month(invoice_date)::INT AS month, COUNT(*) AS n, COALESCE(SUM(total_sales), 0) AS revenue
  FROM history GROUP BY ALL),
sides AS (
  SELECT s.file_id, s.before, s.path, m.year, m.month, m.n AS after_n, m.revenue AS after_revenue, 0 AS before_n, 0 AS before_revenue
  FROM spans s JOIN sums m ON m.file_id = s.file_id WHERE before IS NOT NULL
  UNION ALL
  SELECT s.file_id, s.before, s.path, m.year, m.month, 0, 0, m.n, m.revenue FROM spans s JOIN sums m ON m.file_id = s.before)
SELECT file_id, before AS replaced_file_id, path, year, month, SUM(before_n)::BIGINT AS rows_before, SUM(after_n)::BIGINT AS rows_after,
       SUM(before_revenue)::BIGINT AS revenue_before, SUM(after_revenue)::BIGINT AS revenue_after,
       (SUM(after_revenue) - SUM(before_revenue))::BIGINT AS change
FROM sides GROUP BY ALL"""
REVENUE_AS_KNOWN_SQL = _HISTORY + """,
ends AS (
  SELECT unnest(generate_series(date_trunc('month', MIN(dropped_at AT TIME ZONE 'UTC')) + INTERVAL 1 MONTH,
                                date_trunc('month', MAX(dropped_at AT TIME ZONE 'UTC')) + INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS as_of
  FROM workbook_files),
known AS (
  SELECT year(invoice_date)::INT AS year, month(invoice_date)::INT AS month, as_of, COUNT(*) AS n, COALESCE(SUM(total_sales), 0) AS revenue
  FROM history h JOIN ends e ON h.valid_from AT TIME ZONE 'UTC' < as_of AND (valid_to IS NULL OR valid_to AT TIME ZONE 'UTC' >= as_of) GROUP BY ALL),
months AS (SELECT year, month, MIN(as_of) AS first FROM known GROUP BY ALL),
filled AS (
  SELECT m.year, m.month, e.as_of, COALESCE(k.n, 0) AS n, COALESCE(k.revenue, 0) AS revenue
  FROM months m JOIN ends e ON e.as_of >= m.first
  LEFT JOIN known k ON k.year IS NOT DISTINCT FROM m.year AND k.month IS NOT DISTINCT FROM m.month AND k.as_of = e.as_of)
SELECT year, month, as_of::DATE AS as_of, n::BIGINT AS rows, revenue::BIGINT AS revenue,
       (revenue - COALESCE(LAG(revenue) OVER (PARTITION BY year, month ORDER BY as_of), 0))::BIGINT AS change
FROM filled"""
VERSION_AT_CLOSING_SQL = _HISTORY + """,
rows AS (SELECT *, (date_trunc('month', invoice_date) + INTERVAL 2 MONTH)::DATE AS closing_date FROM history WHERE valid_to IS NULL)
SELECT r.source_file, r.source_row, r.file_id, r.invoice_date, r.closing_date,
       (SELECT s.file_id FROM spans s WHERE s.path = r.source_file AND s.valid_from AT TIME ZONE 'UTC' <= r.closing_date
        AND (s.valid_to IS NULL OR s.valid_to AT TIME ZONE 'UTC' > r.closing_date)) AS closed_file_id
FROM rows r"""
