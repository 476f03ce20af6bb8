"""Connected components of a graph that is far larger than one machine's memory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmold.session import scratch_path


def _lowest(arcs: DataFrame) -> DataFrame:
    """For each node, the smallest of itself and its neighbours."""
    return arcs.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))


def components(links: DataFrame) -> DataFrame:
    """(node, component): the smallest node reachable from each node of the links (a, b).

    Alternates two steps that keep the components: every node points its larger neighbours,
    then its smaller ones, at the smallest node it knows. In the end each component is a star
    around its smallest node. The work of a step is in proportion to the links, and the number
    of steps grows with the logarithm of the longest chain. Null ends don't link.
    """
    spark = links.sparkSession
    folder, step, before = scratch_path(spark, "components"), 0, None
    edges = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    while True:
        both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = both.join(_lowest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        low = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(low, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b")).where("a != b").distinct()
        smaller.write.parquet(f"{folder}/{step}")
        edges = spark.read.schema("a long, b long").parquet(f"{folder}/{step}")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before, step = now, step + 1
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
