"""Structured Streaming over the raw layer: running monthly totals and row dedup.

Both jobs keep their progress in a checkpoint folder and write through
``foreachBatch`` sinks whose effect is idempotent, so a restart that replays a
batch leaves the same result:

* monthly totals keep one state row per (year, month) in the state store and
  rewrite the small complete result each batch;
* dedup keeps, per group of rows equal in every business column, the row
  first in source order. Each batch min-merges its candidates into a result
  table partitioned by invoice month: repeats share their invoice date, so
  they always meet in one partition, and a batch of monthly sheets rewrites
  only the months it holds. A min-merge gives the same table whatever the
  batch boundaries, arrival order or replays.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmold.plans.sales_model import BUSINESS_COLUMNS, RAW_COLUMNS
from starmold.session import scratch_path
from starmold.sources.tables import table_path

DEDUP_PARTITION = "_invoice_month"


def stream_table(spark: SparkSession, tables_dir: str, name: str, schema: StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of one table in a tables folder: ``<name>.parquet``, a file or a folder of files."""
    path = table_path(tables_dir, name)
    if all(f"/{name}.parquet/" in file for file in spark.read.schema(schema).parquet(path).inputFiles()):
        return stream_folder(spark, path, schema, max_files_per_trigger)
    reader = spark.readStream.schema(schema).option("pathGlobFilter", f"{name}.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(tables_dir)


def stream_folder(spark: SparkSession, folder: str, schema: StructType,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream every Parquet file that lands in ``folder``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _run(writer, available_now: bool = True):
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
    return query


# Monthly totals -------------------------------------------------------------------

def monthly_totals(rows: DataFrame) -> DataFrame:
    """Rows and revenue per (year, month) of invoice_date; NULL dates form one group."""
    return rows.groupBy(
        F.year("invoice_date").cast("int").alias("year"),
        F.month("invoice_date").cast("int").alias("month"),
    ).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("total_sales").cast("bigint").alias("revenue"),
    )


def run_monthly_totals(rows: DataFrame, result_path: str, checkpoint: str, available_now: bool = True):
    """Keep monthly totals of a raw-row stream in ``result_path``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(result_path)

    writer = (
        monthly_totals(rows).writeStream.outputMode("complete")
        .foreachBatch(write).option("checkpointLocation", checkpoint)
    )
    return _run(writer, available_now)


def streaming_revenue_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly raw revenue and row counts kept current over a stream of raw rows."""
    schema = spark.read.parquet(f"{tables_dir.rstrip('/')}/invoice_rows.parquet").schema
    base = scratch_path(spark, "monthly-revenue")
    run_monthly_totals(stream_table(spark, tables_dir, "invoice_rows", schema),
                       f"{base}/result", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/result")


# Dedup ----------------------------------------------------------------------------

def _invoice_month() -> F.Column:
    """The dedup partition: invoice month as text, 'none' for rows without a date."""
    return F.coalesce(F.date_format("invoice_date", "yyyy-MM"), F.lit("none"))


def first_of_each_group(rows: DataFrame, keys=BUSINESS_COLUMNS) -> DataFrame:
    """Per group of rows equal in ``keys`` (NULL equal to NULL), the row first in source order."""
    firsts = rows.groupBy(*keys).agg(F.min(F.struct("source_file", "source_row", "promo_code")).alias("_f"))
    return firsts.select(*keys, "_f.promo_code", "_f.source_file", "_f.source_row")


def merge_first_rows(batch: DataFrame, result_path: str, staging_path: str, exists: bool) -> None:
    """Min-merge the batch's first rows into the month-partitioned result table."""
    candidates = first_of_each_group(batch).withColumn(DEDUP_PARTITION, _invoice_month())
    if exists:
        # At most one row per month of history: a small, bounded broadcast.
        touched = candidates.select(DEDUP_PARTITION).distinct()
        current = batch.sparkSession.read.parquet(result_path).join(
            F.broadcast(touched), DEDUP_PARTITION, "left_semi")
        merged = first_of_each_group(current.drop(DEDUP_PARTITION).unionByName(candidates.drop(DEDUP_PARTITION)))
        candidates = merged.withColumn(DEDUP_PARTITION, _invoice_month())
    candidates.select(*RAW_COLUMNS, DEDUP_PARTITION).write.mode("overwrite").parquet(staging_path)
    (batch.sparkSession.read.parquet(staging_path).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(DEDUP_PARTITION).parquet(result_path))


def run_row_dedup(rows: DataFrame, result_path: str, work_dir: str, available_now: bool = True):
    """Pass a raw-row stream through once, keeping the first row of each repeat group."""
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        try:
            spark.read.parquet(result_path)
            exists = True
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            exists = False
        merge_first_rows(batch, result_path, f"{work_dir}/staging/{batch_id}", exists)

    writer = rows.writeStream.foreachBatch(write).option("checkpointLocation", f"{work_dir}/checkpoint")
    return _run(writer, available_now)


def streaming_row_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw row once: the first in source order of every repeat group."""
    schema = spark.read.parquet(f"{tables_dir.rstrip('/')}/invoice_rows.parquet").schema
    base = scratch_path(spark, "row-dedup")
    run_row_dedup(stream_table(spark, tables_dir, "invoice_rows", schema), f"{base}/result", base)
    return spark.read.parquet(f"{base}/result").select(*RAW_COLUMNS)


STREAMING_REVENUE_BY_MONTH_SQL = """
SELECT CAST(year(invoice_date) AS INTEGER) AS year, CAST(month(invoice_date) AS INTEGER) AS month,
       CAST(COUNT(*) AS BIGINT) AS rows, CAST(SUM(total_sales) AS BIGINT) AS revenue
FROM invoice_rows GROUP BY 1, 2"""

_BUSINESS = ", ".join(BUSINESS_COLUMNS)
STREAMING_ROW_DEDUP_SQL = f"""
SELECT {", ".join(RAW_COLUMNS)} FROM invoice_rows
QUALIFY ROW_NUMBER() OVER (PARTITION BY {_BUSINESS} ORDER BY source_file, source_row) = 1"""
