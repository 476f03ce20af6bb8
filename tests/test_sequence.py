"""Distributed numbering equals a global window, on both the small and the range-partitioned path."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starmold.operators.sequence import dense_sequence, number_in_order, running_offset


@pytest.fixture()
def rows(spark):
    # Made-up rows: one file holds most rows (skew), others few; a second key breaks ties.
    df = spark.range(0, 20_000).select(
        F.when(F.col("id") % 10 < 7, F.lit("hot.xlsx")).otherwise(F.concat(F.lit("f"), (F.col("id") % 37).cast("string")))
        .alias("source_file"),
        F.floor(F.col("id") / 3).cast("int").alias("source_row"),
        (F.col("id") % 3).cast("int").alias("tie"),
        (F.col("id") % 5).alias("w"),
    )
    return df.dropDuplicates(["source_file", "source_row", "tie"])


@pytest.mark.parametrize("small_rows", [0, 1_000_000])
def test_dense_sequence_both_paths(spark, rows, small_rows):
    order = ["source_file", "source_row", "tie"]
    got, n = running_offset(rows, order, "before", None, (), 7, small_rows)
    ref = rows.withColumn("ref", F.row_number().over(Window.orderBy(*order)) - 1)
    joined = got.join(ref, order)
    assert n == rows.count() == joined.count()
    assert joined.filter(F.col("before") != F.col("ref")).count() == 0


def test_weighted_offsets_on_range_path(spark, rows):
    order = ["source_file", "source_row", "tie"]
    got, _ = running_offset(rows, order, "before", "w", (), 5, small_rows=0)
    ref = rows.withColumn("ref", F.coalesce(F.sum("w").over(
        Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    assert got.join(ref, order).filter(F.col("before") != F.col("ref")).count() == 0


def test_grouped_sequence_on_range_path(spark, rows):
    got, _ = dense_sequence(rows, ["source_row", "tie"], "k", group_by=["source_file"], num_partitions=6)
    ref = rows.withColumn("ref", F.row_number().over(Window.partitionBy("source_file").orderBy("source_row", "tie")))
    assert got.join(ref, ["source_file", "source_row", "tie"]).filter(F.col("k") != F.col("ref")).count() == 0


def test_number_in_order_with_small_chunks(spark, rows):
    got = number_in_order(rows, ["source_file"], "source_row", ["tie"], "tid", chunk_rows=37)
    ref = rows.withColumn("ref", F.row_number().over(Window.orderBy("source_file", "source_row", "tie")))
    joined = got.join(ref, ["source_file", "source_row", "tie"])
    assert joined.count() == rows.count()
    assert joined.filter(F.col("tid") != F.col("ref")).count() == 0
