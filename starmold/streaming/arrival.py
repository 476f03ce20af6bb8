"""Streaming ingestion of dropped workbooks, and what runs downstream of it.

The drop catalogue is read as a stream. Each micro-batch loads its drops
(the latest per path within the batch) under the workbook load rules and
writes two logs into folders named by the batch id:

* ``rows/batch=<id>``: typed sheet rows with lineage and the drop's file_id;
* ``files/batch=<id>``: one status row per drop (loaded or rejected, reasons,
  rows loaded).

Writing by batch id makes a replayed batch overwrite its own output, so a
restart at any point neither loses nor doubles a file, and the stream's
checkpoint resumes after the last committed batch. The raw layer is the rows
of the current drop of each path: the latest logged drop by (dropped_at,
file_id), so a re-dropped path replaces its earlier rows, and a path whose
latest drop was rejected has no rows.

Downstream, the row log is itself a file stream: daily revenue that drops
rows older than a watermark (applied explicitly, since Spark's own watermark
only guarantees to keep rows within it), and model refresh that appends each
batch's increment to a published model keyed by batch id. When a path is dropped
again, the increments from the replaced drop on are withdrawn and made anew.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmold.plans.incremental import ModelTables, arrival_key, model_increment
from starmold.plans.publish import Warehouse
from starmold.plans.sales_model import FACT_SCHEMA, MODEL_TABLES, RAW_COLUMNS
from starmold.plans.workbooks import SALES_SHEET, publish_model
from starmold.session import scratch_path
from starmold.sources.tables import read_table
from starmold.sources.workbook_cells import SheetSchema, load_workbooks
from starmold.sources.xlsx import BINARY_FILES, decode_files, store_records
from starmold.streaming.raw_streams import _run, stream_folder, stream_table

STATUS_COLUMNS = ["file_id", "path", "dropped_at", "status", "reasons", "bad_cells", "rows", "header_cells"]


def _latest_per_path(drops: DataFrame) -> DataFrame:
    latest = drops.groupBy("path").agg(
        F.max_by(F.col("file_id"), F.struct("dropped_at", "file_id")).alias("file_id")
    )
    return drops.join(latest.select("file_id"), "file_id", "left_semi")


def ingest_batch(drops: DataFrame, cells: DataFrame, log_dir: str, batch_id: int,
                 schema: SheetSchema = SALES_SHEET) -> None:
    """Load one batch of drops and write its row and status logs under ``batch=<id>``."""
    result = load_workbooks(_latest_per_path(drops), cells, schema)
    part = f"batch={batch_id:012d}"
    result.files.select(*STATUS_COLUMNS).write.mode("overwrite").parquet(f"{log_dir}/files/{part}")
    result.rows.select(*RAW_COLUMNS, "file_id", "dropped_at").write.mode("overwrite").parquet(
        f"{log_dir}/rows/{part}")


def run_arrival_ingest(drops: DataFrame, cells: DataFrame, log_dir: str, checkpoint: str,
                       available_now: bool = True):
    """Stream drops into the row and status logs."""
    def write(batch: DataFrame, batch_id: int) -> None:
        ingest_batch(batch, cells, log_dir, batch_id)

    writer = drops.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


def run_workbook_ingest(spark: SparkSession, landing: str, log_dir: str, checkpoint: str, workbook_path: Column | None = None,
                        files_per_batch: int | None = None, glob: str = "*.xlsx", available_now: bool = True):
    """Stream .xlsx files that land below ``landing`` into the row and status logs.

    Each batch decodes its files once, into ``decoded/batch=<id>``. Spark's file streams take a path
    only once, so a workbook that is sent again must land as a new file, such as one in a folder for
    each delivery; ``workbook_path`` then makes the workbook's own path out of the file's ``path``.
    """
    reader = spark.readStream.format("binaryFile").schema(BINARY_FILES).option("pathGlobFilter", glob).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)

    def write(batch: DataFrame, batch_id: int) -> None:
        drops, cells = store_records(decode_files(batch, workbook_path), f"{log_dir}/decoded/batch={batch_id:012d}")
        ingest_batch(drops, cells, log_dir, batch_id)

    return _run(reader.load(landing).writeStream.foreachBatch(write).option("checkpointLocation", checkpoint), available_now)


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def current_raw_layer(spark: SparkSession, log_dir: str, columns: list[str] = RAW_COLUMNS) -> DataFrame:
    """Rows of the latest logged drop of every path (none for rejected drops)."""
    files = _read_or_none(spark, f"{log_dir}/files")
    rows = _read_or_none(spark, f"{log_dir}/rows")
    if files is None or rows is None:
        raise ValueError(f"nothing has been ingested into {log_dir}")
    current = _latest_per_path(files.drop("batch")).filter(F.col("status") == "loaded")
    return rows.join(current.select("file_id"), "file_id", "left_semi").select(*columns)


def arrival_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw layer after streaming every drop of the catalogue, in arrival order."""
    files_schema = read_table(spark, tables_dir, "workbook_files").schema
    cells = read_table(spark, tables_dir, "sheet_cells")
    base = scratch_path(spark, "arrival")
    drops = stream_table(spark, tables_dir, "workbook_files", files_schema)
    run_arrival_ingest(drops, cells, f"{base}/log", f"{base}/checkpoint")
    return current_raw_layer(spark, f"{base}/log")


# Daily revenue with a watermark ---------------------------------------------------

def _daily_partials(rows: DataFrame) -> DataFrame:
    return rows.groupBy("invoice_date").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("total_sales").alias("revenue"),
        F.count("total_sales").alias("revenue_values"),
    )


def daily_revenue_batch(batch: DataFrame, out_dir: str, batch_id: int, delay_days: int) -> None:
    """Aggregate one batch after dropping rows older than the watermark.

    The watermark is the latest invoice date seen in earlier batches minus
    ``delay_days``. The batch writes its daily partial sums and its latest
    date under its batch id, so a replay rewrites the same output.
    """
    spark = batch.sparkSession
    seen = _read_or_none(spark, f"{out_dir}/progress")
    dated = batch.filter(F.col("invoice_date").isNotNull())
    if seen is not None:
        latest = seen.filter(F.col("batch") < F.lit(batch_id)).agg(F.max("latest")).first()[0]
        if latest is not None:
            dated = dated.filter(F.col("invoice_date") >= F.date_sub(F.lit(latest), delay_days))
    part = f"batch={batch_id:012d}"
    _daily_partials(dated).write.mode("overwrite").parquet(f"{out_dir}/partials/{part}")
    batch.agg(F.max("invoice_date").alias("latest")).write.mode("overwrite").parquet(
        f"{out_dir}/progress/{part}")


def run_daily_revenue(rows: DataFrame, out_dir: str, checkpoint: str, delay_days: int = 60,
                      available_now: bool = True):
    """Keep daily revenue of a row stream, dropping rows more than ``delay_days`` late."""
    def write(batch: DataFrame, batch_id: int) -> None:
        daily_revenue_batch(batch, out_dir, batch_id, delay_days)

    writer = rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


def daily_revenue(spark: SparkSession, out_dir: str) -> DataFrame:
    """Revenue and rows per invoice day from the partials kept so far."""
    partials = spark.read.parquet(f"{out_dir}/partials")
    return partials.groupBy("invoice_date").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.when(F.sum("revenue_values") > 0, F.sum("revenue")).cast("bigint").alias("revenue"),
    )


def daily_revenue_in_drop_order(rows: DataFrame, delay_days: int = 60) -> DataFrame:
    """Revenue and rows per invoice day, without rows that were late when their workbook landed.

    A workbook's watermark is the latest invoice date in all workbooks that landed before it,
    minus ``delay_days``. So the result follows from the order of landing alone, however the
    rows were batched or stored.
    """
    drops = rows.groupBy("file_id", "dropped_at", F.trunc("dropped_at", "month").alias("month")).agg(
        F.max("invoice_date").alias("latest"))
    in_month = Window.partitionBy("month").orderBy("dropped_at", "file_id").rowsBetween(Window.unboundedPreceding, -1)
    months = drops.groupBy("month").agg(F.max("latest").alias("latest")).select(  # one row a month
        "month", F.max("latest").over(Window.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)).alias("before"))
    seen = F.greatest(F.max("latest").over(in_month), F.col("before"))
    watermarks = drops.join(months, "month").select("file_id", F.date_sub(seen, delay_days).alias("watermark"))
    kept = rows.join(watermarks, "file_id").filter(F.col("watermark").isNull() | (F.col("invoice_date") >= F.col("watermark")))
    return _daily_partials(kept.filter(F.col("invoice_date").isNotNull())).select(
        "invoice_date", "rows", F.col("revenue").cast("bigint").alias("revenue"))


def windowed_revenue_with_watermark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily revenue over streamed workbook rows; rows dated more than 60 days before the
    latest date of workbooks that landed earlier are dropped."""
    files_schema = read_table(spark, tables_dir, "workbook_files").schema
    cells = read_table(spark, tables_dir, "sheet_cells")
    base = scratch_path(spark, "daily-revenue")
    run_arrival_ingest(stream_table(spark, tables_dir, "workbook_files", files_schema),
                       cells, f"{base}/log", f"{base}/ingest-checkpoint")
    rows = current_raw_layer(spark, f"{base}/log", ["file_id", "dropped_at", "invoice_date", "total_sales"])
    return daily_revenue_in_drop_order(rows)


# Model refresh ----------------------------------------------------------------------

BASE = -1
DROP_COLUMNS = ["file_id", "path", "dropped_at", "date1904"]


def live_batches(spark: SparkSession, warehouse: Warehouse, before: int | None = None) -> list[int]:
    """Batches (before a given one) whose increments make up the model, the base first.

    Each applied batch names the first batch that it replaces, or itself.
    """
    log = _read_or_none(spark, warehouse.path("processed", "_applied_batches"))
    live = [BASE]
    for row in [] if log is None else log.orderBy("batch").collect():  # one small row a batch
        if before is None or row.batch < before:
            while live[-1] >= row.replaces_from:
                live.pop()
            live.append(row.batch)
    return live


def refreshed_table(spark: SparkSession, warehouse: Warehouse, name: str, batches: list[int] | None = None) -> DataFrame:
    """A table of the refreshed model, as of the given batches or of all that are live."""
    batches = live_batches(spark, warehouse) if batches is None else batches
    return spark.read.parquet(warehouse.path("processed", name)).filter(F.col("batch").isin(batches)).drop("batch")


def _drops_to_apply(spark: SparkSession, drops: DataFrame, warehouse: Warehouse, batch_id: int,
                    live: list[int]) -> tuple[DataFrame, int]:
    """The drops that a batch applies, and the first earlier batch that they replace (or its own id).

    New are those newer than what is applied at their path. Drops apply in order of arrival, so the
    batches from the first replaced or later drop on are withdrawn, and what else they held is applied again.
    """
    latest = _latest_per_path(drops).select(*DROP_COLUMNS)
    applied = _read_or_none(spark, warehouse.path("processed", "_applied_drops"))
    if applied is None:
        return latest, batch_id
    key = arrival_key(F.col("dropped_at"), F.col("file_id"))
    applied = applied.filter(F.col("batch").isin(live)).withColumn("_key", key)
    seen = applied.select("path", F.col("_key").alias("_seen"))
    new = latest.withColumn("_key", key).join(seen, "path", "left").filter(F.col("_seen").isNull() | (F.col("_key") > F.col("_seen")))
    first = new.agg(F.min("_key")).first()[0]
    replaced = applied.join(new.select("path", F.lit(True).alias("_new")), "path", "left").filter(F.col("_new") | (F.col("_key") > F.lit(first)))
    replaces_from = replaced.agg(F.coalesce(F.min("batch").cast("long"), F.lit(batch_id).cast("long"))).first()[0]
    again = applied.filter(F.col("batch") >= replaces_from).join(new.select("path"), "path", "left_anti")
    return new.select(*DROP_COLUMNS).unionByName(again.select(*DROP_COLUMNS)), replaces_from


def refresh_batch(spark: SparkSession, drops: DataFrame, cells: DataFrame, warehouse: Warehouse,
                  batch_id: int) -> None:
    """Apply one batch of drops to the published model, written under its batch id.

    The result is that of applying the current drop of every path to the base, whatever the
    batches. The batch counts from its last write on, so a failed one can be run again.
    """
    live = live_batches(spark, warehouse, batch_id)
    todo, replaces_from = _drops_to_apply(spark, drops, warehouse, batch_id, live)
    kept = [b for b in live if b < replaces_from]
    model = ModelTables(*[refreshed_table(spark, warehouse, name, kept) for name in MODEL_TABLES])
    inc = model_increment(model, load_workbooks(todo, cells, SALES_SHEET).rows)
    for name, df in zip(MODEL_TABLES, [inc.retailer, inc.region, inc.state, inc.city, inc.product, inc.sales_method, inc.fact], strict=True):
        (df.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch")
         .parquet(warehouse.path("processed", name)))
    todo.write.mode("overwrite").parquet(f"{warehouse.path('processed', '_applied_drops')}/batch={batch_id}")
    (spark.range(1).select(F.lit(replaces_from).cast("long").alias("replaces_from")).write.mode("overwrite")
     .parquet(f"{warehouse.path('processed', '_applied_batches')}/batch={batch_id}"))


def publish_base_for_stream(spark: SparkSession, raw: DataFrame, warehouse: Warehouse) -> None:
    """Publish the base model with every table partitioned as batch -1."""
    staging = Warehouse(f"{warehouse.root.rstrip('/')}/_base")
    publish_model(spark, raw, staging)
    for name in MODEL_TABLES:
        (staging.read(spark, "processed", name).withColumn("batch", F.lit(BASE).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch")
         .parquet(warehouse.path("processed", name)))


def run_model_refresh(drops: DataFrame, cells: DataFrame, warehouse: Warehouse, checkpoint: str,
                      available_now: bool = True):
    def write(batch: DataFrame, batch_id: int) -> None:
        refresh_batch(batch.sparkSession, batch, cells, warehouse, batch_id)

    writer = drops.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


def streaming_model_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact after applying each streamed drop to the model built from invoice_rows."""
    files_schema = read_table(spark, tables_dir, "workbook_files").schema
    cells = read_table(spark, tables_dir, "sheet_cells")
    base = scratch_path(spark, "model-refresh")
    warehouse = Warehouse(f"{base}/warehouse")
    publish_base_for_stream(spark, read_table(spark, tables_dir, "invoice_rows"), warehouse)
    run_model_refresh(stream_table(spark, tables_dir, "workbook_files", files_schema),
                      cells, warehouse, f"{base}/checkpoint")
    return refreshed_table(spark, warehouse, "sales_transaction").select(*[c for c, _ in FACT_SCHEMA])
