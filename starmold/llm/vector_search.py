"""Nearest vectors by cosine, found through a permutation index.

A vector is described by the order in which it sees a fixed set of pivot vectors, nearest
first. It is posted in the inverted files of its first ``posted`` pivots; a query reads the
files of its first ``visited`` pivots. Within a file, vectors are ranked by how far the order in
which they see the first ``ordered`` pivots of all is from the query's (Spearman's footrule), and
the nearest ``depth`` share of them is compared with the query exactly, in double precision.

The pivots are a sample of the vectors whose size is the square root of their number, so files
and the work of a query grow only with that root. Every vector is indexed. Equal vectors are
indexed once with their smallest ids, so a group of copies, however large, is one entry. A file
with many entries is split into shards, and one with many queries serves them in parts.

Vectors that are null or zero, or hold null or non-finite numbers, take no part, nor do rows
without an id or with another length than ``dimensions`` (by default the commonest). A row
that repeats id and vector counts once. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmold.session import scratch_path

#: Entries of an inverted file that one task handles, about.
SHARD = 20_000

#: Queries of an inverted file that one task answers, about.
QUERY_PART = 2_000

#: Pivots of small tables.
LEAST_PIVOTS = 128


def _usable(vectors: DataFrame, dimensions: int | None) -> DataFrame:
    number = F.col("vector")
    bad = F.exists(number, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    good = vectors.dropna().where(~bad & F.exists(number, lambda x: x != 0)).distinct()
    if dimensions is None:
        most = good.groupBy(F.size(number).alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
        dimensions = most[0].n if most else 0
    return good.where(F.size(number) == dimensions)


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float64)


def _nearness(x: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return (x / np.linalg.norm(x, axis=1, keepdims=True)) @ pivots.T


def _ranks(x: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The position of each pivot in the order in which each row of x sees them."""
    order = np.argsort(-_nearness(x, pivots), axis=1, kind="stable")
    ranks = np.empty(order.shape, np.int16)
    np.put_along_axis(ranks, order, np.arange(order.shape[1], dtype=np.int16)[None], axis=1)
    return ranks


def nearest_vectors(spark: SparkSession, vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding",
                    pivots: int | None = None, posted: int = 8, visited: int = 24, ordered: int = 128, depth: float = 0.15, dimensions: int | None = None) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest vectors found for each query row.

    ``is_query`` is a condition on the column vec_id. Ties go to the smaller vec_id. ``pivots`` is by
    default the square root of the number of different vectors, LEAST_PIVOTS at least.
    """
    rows = _usable(vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector")), dimensions)
    folder = scratch_path(spark, "vectors")
    first_copies = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    (rows.withColumn("copy", first_copies).where(F.col("copy") <= k + 1)
     .groupBy("vector").agg(F.array_sort(F.collect_list("vec_id")).alias("ids")).write.parquet(f"{folder}/entries"))
    entries = spark.read.parquet(f"{folder}/entries")
    pivots = pivots or max(LEAST_PIVOTS, round(entries.count() ** 0.5))
    sample = entries.orderBy(F.xxhash64(F.col("ids")[0]), F.col("ids")[0]).limit(pivots).select("vector").collect()
    if not sample:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    centre = np.array([r.vector for r in sample])
    centre /= np.linalg.norm(centre, axis=1, keepdims=True)

    def files(lists: int):
        def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    near = _nearness(np.stack(batch.column(0).to_numpy(zero_copy_only=False)), centre)
                    own = np.argpartition(-near, min(lists, len(centre)) - 1, axis=1)[:, :lists]
                    row = pa.array(np.repeat(np.arange(len(own)), own.shape[1]))
                    yield pa.record_batch([pa.array(own.ravel().astype(np.int32)), batch.column(0).take(row), batch.column(1).take(row)], ["pivot", "vector", "ids"])
        return read

    schema = "pivot int, vector array<double>, ids array<long>"
    own = F.xxhash64(F.col("ids")[0])
    index = entries.select("vector", "ids").mapInArrow(files(posted), schema)
    asked = rows.where(is_query).groupBy("vector").agg(F.array(F.min("vec_id")).alias("ids")).mapInArrow(files(visited), schema)
    index.write.parquet(f"{folder}/index")
    asked.write.parquet(f"{folder}/asked")
    index, asked = spark.read.parquet(f"{folder}/index"), spark.read.parquet(f"{folder}/asked")
    # A row for each pivot: into how many shards its file goes, and into how many parts its queries.
    split = F.broadcast(index.groupBy("pivot").agg(F.ceil(F.count("*") / SHARD).alias("shards"))
                        .join(asked.groupBy("pivot").agg(F.ceil(F.count("*") / QUERY_PART).alias("parts")), "pivot"))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    index = index.join(split, "pivot").withColumn("shard", F.pmod(own, "shards")).withColumn("part", every("parts")).drop("shards", "parts")
    asked = asked.join(split, "pivot").withColumn("part", F.pmod(own, "parts")).withColumn("shard", every("shards")).drop("shards", "parts")

    def compare(there: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(there) and len(queries):
            x, ids = _matrix(there.vector), there.ids.to_numpy()
            smallest, x_ranks, x_norm = np.array([i[0] for i in ids]), _ranks(x, centre[:ordered]), np.linalg.norm(x, axis=1)
            take = min(len(x), max(int(np.ceil(depth * len(x))), 4 * (k + 1)))
            y = _matrix(queries.vector)
            for asking, q, ranks in zip(queries.ids, y, _ranks(y, centre[:ordered]), strict=True):
                near = np.argpartition(np.abs(x_ranks - ranks).sum(axis=1, dtype=np.int32), take - 1)[:take]
                score = np.einsum("ij,j->i", x[near], q) / (x_norm[near] * np.sqrt(np.einsum("i,i->", q, q)))
                best = np.lexsort((smallest[near], -score))[:k + 1]
                out += [(int(asking[0]), ids[near[i]], float(score[i])) for i in best]
        return pd.DataFrame(out, columns=["asking", "ids", "score"])

    found = (index.groupBy("pivot", "shard", "part").cogroup(asked.groupBy("pivot", "shard", "part"))
             .applyInPandas(compare, "asking long, ids array<long>, score double")
             .select("asking", "score", F.explode("ids").alias("vec_id")).distinct())
    asking = Window.partitionBy("vector")
    queries = rows.where(is_query).withColumn("asking", F.min("vec_id").over(asking)).select(F.col("vec_id").alias("query_id"), "asking")
    # A query's own entry can be among those found, so k + 1 others of each vector are enough.
    top = F.row_number().over(Window.partitionBy("asking").orderBy(F.desc("score"), "vec_id"))
    found = found.withColumn("top", top).where(F.col("top") <= k + 1).drop("top")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (queries.join(found, "asking").where("vec_id != query_id").withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
