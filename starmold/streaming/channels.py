"""Alarms for arrival channels that fall silent, kept while drops stream in.

Two drops of a channel that lie within one stretch of ``SILENCE`` can't have a silence between them.
So the state holds only the first and last arrival per channel and stretch, however many drops there
are. Each batch of the stream writes its own under its batch id, and then the alarms that have become
due with it. The clock is the latest arrival of any channel. A batch that is run again after a stop
writes the same, and the silences follow from the whole state alone, so neither batches nor restarts
change the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmold.session import scratch_path
from starmold.sources.tables import read_table
from starmold.streaming.raw_streams import _run, stream_table

#: A channel is silent when more than so many seconds pass without a drop.
SILENCE = 45 * 24 * 3600

STATE = "channel string, stretch long, first timestamp, last timestamp, batch long"
ALARMS = "channel string, silent_since timestamp, alarm_at timestamp, resumed_at timestamp"


def arrivals(drops: DataFrame, silence: int = SILENCE) -> DataFrame:
    """First and last arrival of each channel in each stretch of ``silence`` seconds."""
    return drops.groupBy("channel", F.floor(F.unix_seconds("dropped_at") / silence).alias("stretch")).agg(
        F.min("dropped_at").alias("first"), F.max("dropped_at").alias("last"))


def silences(state: DataFrame, silence: int = SILENCE) -> DataFrame:
    """Every silence that is over or, by the latest arrival of any channel, due for an alarm."""
    stretches = state.groupBy("channel", "stretch").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    now = stretches.agg(F.max("last")).first()[0]
    resumed = F.lead("first").over(Window.partitionBy("channel").orderBy("stretch"))
    alarm = F.timestamp_add("SECOND", F.lit(silence), "last")
    found = stretches.select("channel", F.col("last").alias("silent_since"), alarm.alias("alarm_at"), resumed.alias("resumed_at"))
    return found.filter(F.coalesce("resumed_at", F.lit(now).cast("timestamp")) > F.col("alarm_at"))


def run_channel_alarms(drops: DataFrame, log_dir: str, checkpoint: str, silence: int = SILENCE, available_now: bool = True):
    """Stream drops into the state under ``log_dir`` and write each alarm when it becomes due."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        arrivals(batch, silence).write.mode("overwrite").parquet(f"{log_dir}/state/batch={batch_id}")
        state = spark.read.schema(STATE).parquet(f"{log_dir}/state").filter(F.col("batch") <= batch_id)
        before = silences(state.filter(F.col("batch") < batch_id), silence).select("channel", "silent_since")
        due = silences(state, silence).join(before, ["channel", "silent_since"], "left_anti")
        due.write.mode("overwrite").parquet(f"{log_dir}/alarms/batch={batch_id}")

    return _run(drops.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint), available_now)


def raised_alarms(spark: SparkSession, log_dir: str) -> DataFrame:
    """The alarms as they were raised, each once; resumed_at is NULL if the channel was still silent."""
    return spark.read.schema(ALARMS + ", batch long").parquet(f"{log_dir}/alarms")


def channel_silences(spark: SparkSession, log_dir: str, silence: int = SILENCE) -> DataFrame:
    """All silences so far, with the end of those that are over."""
    return silences(spark.read.schema(STATE).parquet(f"{log_dir}/state"), silence)


def silent_channel_alarms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silences of more than 45 days per arrival channel, after streaming every drop."""
    schema, base = read_table(spark, tables_dir, "workbook_files").schema, scratch_path(spark, "channels")
    run_channel_alarms(stream_table(spark, tables_dir, "workbook_files", schema), f"{base}/log", f"{base}/checkpoint")
    return channel_silences(spark, f"{base}/log")


SILENT_CHANNEL_ALARMS_SQL = """
WITH gaps AS (
  SELECT channel, dropped_at AS silent_since, dropped_at + INTERVAL 1080 HOUR AS alarm_at,
         LEAD(dropped_at) OVER (PARTITION BY channel ORDER BY dropped_at) AS resumed_at
  FROM workbook_files)
SELECT * FROM gaps WHERE COALESCE(resumed_at, (SELECT MAX(dropped_at) FROM workbook_files)) > alarm_at"""
