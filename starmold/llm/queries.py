"""The training-data operators applied to whole tables.

Each function takes (spark, tables_dir), a folder with documents, labels, pages, embeddings and
benchmark as Parquet, and returns one row per document, page, piece, query or found item.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmold.llm import byte_pairs, decontamination, line_dedup, packing, quality, repeated_text, sharding, toxicity, vector_search, warc, whitening
from starmold.llm import similar_documents as similar
from starmold.llm.learning import held_out
from starmold.session import scratch_path

#: Shards that documents are placed on.
SHARDS = {f"shard-{k:03d}": 1 for k in range(64)}


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def byte_bpe(folder: str | None = None) -> str:
    """The byte-level tokenizer's definition, from ``folder`` or the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents with a Jaccard similarity of 0.8 or more over five-word runs."""
    return similar.similar_documents(spark, _table(spark, tables_dir, "documents"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability that each document is toxic."""
    docs = _table(spark, tables_dir, "documents")
    scores = toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, _table(spark, tables_dir, "labels")))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "flagged")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages, written to web archives and read back in the order of URL and time."""
    history = warc.archive_pages(spark, _table(spark, tables_dir, "pages"), scratch_path(spark, "archives"), F.current_timestamp())
    return history.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth vector."""
    return vector_search.nearest_vectors(spark, _table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def documents_without_common_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each document keeps when lines in ten or more documents are dropped."""
    kept = line_dedup.remove_common_lines(spark, _table(spark, tables_dir, "documents"), min_docs=10)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.encode("text", "UTF-8"), 256).alias("kept_sha256"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability that each document is of good quality."""
    docs = _table(spark, tables_dir, "documents")
    model = quality.learn_quality(docs, _table(spark, tables_dir, "labels"))
    scores = docs.select("doc_id", held_out().alias("held_out"), quality.quality_score(model, F.col("text")).alias("score"))
    return scores.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def documents_without_repeated_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each document keeps when strings of 100 bytes that occur earlier are removed."""
    kept = repeated_text.remove_repeated_text(spark, _table(spark, tables_dir, "documents"), length=100)
    return kept.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"), "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of each document's tokens in training sequences of 1,024."""
    return packing.pack_documents(spark, _table(spark, tables_dir, "documents"), byte_bpe(), capacity=1024, end_id=2, with_ids=False)


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of each document."""
    return sharding.place(spark, _table(spark, tables_dir, "documents"), SHARDS, ["doc_id"])


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The benchmark items that each document contains."""
    return decontamination.find_benchmark_items(spark, _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number and hash of each document's token ids, and the hash of the text decoded from them."""
    encoded = byte_pairs.encode_documents(_table(spark, tables_dir, "documents"), byte_bpe(), with_ids=False, with_text=True)
    return encoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2(F.encode("text", "UTF-8"), 256).alias("decoded_sha256"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to 32 whitened components of every embedding, one to a row."""
    vectors, model = whitening.whiten(_table(spark, tables_dir, "embeddings"), most=32)
    explained = F.array(*map(F.lit, model.explained.tolist() if model else [])).cast("array<double>")
    return (vectors.select("vec_id", F.col("deviation").try_cast("long").alias("deviation"), F.posexplode(F.arrays_zip("whitened", explained.alias("explained"))).alias("place", "own"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.count if model else 0).cast("long").alias("n"), "deviation",
                    "own.whitened", "own.explained", F.lit(model.identity_error if model else 0.0).alias("identity_error")))
