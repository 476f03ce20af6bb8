"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, tables_dir), works on all documents that the one before kept, and
returns a DataFrame that is stored before the next one reads it. All but the last return the
columns of the documents. Stages judge rows, not ids: where ids repeat or are missing, the rows get
keys of their own, so a clean text stays even if another with its id goes, and of equal rows one stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmold.llm import decontamination, line_dedup, packing, quality
from starmold.llm import similar_documents as similar
from starmold.llm.queries import byte_bpe
from starmold.session import scratch_path

#: Ids up to which a table of rejected documents is broadcast, at about 16 bytes each.
SMALL = 2_000_000


def _keyed(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with a column row_key that tells all rows apart: the id if it does, else a number stored with the row."""
    unclear = docs.groupBy("doc_id").count().where("count > 1 or doc_id is null")
    if unclear.isEmpty():
        return docs.withColumn("row_key", F.col("doc_id").cast("long"))
    path = scratch_path(spark, "keyed")
    docs.withColumn("row_key", F.monotonically_increasing_id()).write.parquet(path)
    return spark.read.parquet(path)


def _without(spark: SparkSession, keyed: DataFrame, rejected: DataFrame) -> DataFrame:
    """The rows of ``keyed`` whose key isn't in the only column of ``rejected``, without their keys."""
    path = scratch_path(spark, "rejected")
    rejected.toDF("row_key").distinct().write.parquet(path)
    rejected = spark.read.schema("row_key long").parquet(path)
    return keyed.join(F.broadcast(rejected) if rejected.count() <= SMALL else rejected, "row_key", "left_anti").drop("row_key")


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose probability of good quality is below 0.3."""
    model = quality.learn_quality(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return docs.where(quality.quality_score(model, F.col("text")) >= 0.3)


def without_common_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop lines found in ten or more documents; n_chars follows."""
    whole = _keyed(spark, docs).select("row_key", "text", F.struct(*docs.columns).dropFields("text").alias("rest"))
    kept = line_dedup.remove_common_lines(spark, whole, min_docs=10, id_col="row_key", carry="rest")
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return kept.select(*(new.get(c, F.col("carried")[c]).alias(c) for c in docs.columns))


def one_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id (or key) of each group of similar ones."""
    keyed = _keyed(spark, docs)
    groups = similar.similar_documents(spark, keyed, id_col="row_key")
    return _without(spark, keyed, groups.where("component_id != doc_id").select("doc_id"))


def without_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    keyed = _keyed(spark, docs)
    found = decontamination.find_benchmark_items(spark, keyed, spark.read.parquet(f"{tables_dir}/benchmark.parquet"), id_col="row_key")
    return _without(spark, keyed, found.select("doc_id"))


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of all documents with their places in sequences of 1,024."""
    return packing.pack_documents(spark, docs, byte_bpe(), capacity=1024, end_id=2)


STAGES = [
    ("quality classifier", good_quality),
    ("line dedup", without_common_lines),
    ("n-gram Jaccard join", one_of_similar),
    ("benchmark decontamination", without_benchmark),
    ("best-fit packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table, storing what each returns."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in STAGES:
        path = scratch_path(spark, "stage")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
