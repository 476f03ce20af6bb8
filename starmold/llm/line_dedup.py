r"""Removal of lines that many documents share.

What a corpus has in lines is kept as levelled sorted runs, like a log-structured store:
each batch of documents is merge-joined with the runs before it. Lines that are common already
(``min_docs`` documents hold them) drop out, those that become common with this batch go to a list
of their own, and the rest are added as one more run of (line key, documents that hold it), sorted
by key. ``fanout`` runs of a level are merged into one run of the next, without what is common by
then. So the lines that nearly all documents share are counted once, and a new batch costs its own
run and the merges, not a recount. In the end every document is rid of the common lines.

A line's key is a 64-bit hash of the line without white space at both ends and with A-Z in
lower case. Lines with fewer than ``min_chars`` characters left are never common.

Rows without an id are left out. Null and empty texts are one empty line. Rows that repeat
an id count as one document and are each cleaned. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmold.llm.hashing import line_bounds, piece_hashes, row_chunks, strip, text_bytes
from starmold.session import scratch_path

#: Common keys up to which they are broadcast, at about 8 bytes each.
BROADCAST_KEYS = 2_000_000


def _line_keys(data: np.ndarray, offsets: np.ndarray, min_chars: int) -> tuple[np.ndarray, ...]:
    starts, ends, row_at = line_bounds(data, offsets)
    a, b = strip(data, starts, ends)
    chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    return starts, ends, row_at, piece_hashes(data, a, b).view(np.int64), chars[b] - chars[a] >= max(min_chars, 1)


def document_lines(docs: DataFrame, min_chars: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, keys): the distinct keys of each document's lines."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            keys = []
            for a, b in row_chunks(offsets):
                part = data[offsets[a]:offsets[b]]
                _, _, row_at, key, counts = _line_keys(part, offsets[a:b + 1] - offsets[a], min_chars)
                keys += [np.unique(key[i:j][counts[i:j]]) for i, j in zip(row_at[:-1], row_at[1:], strict=True)]
            yield pa.record_batch([batch.column(0), pa.array(keys, pa.list_(pa.int64()))], ["doc_id", "keys"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).where("doc_id is not null")
    return rows.mapInArrow(read, "doc_id long, keys array<long>")


class LineRuns:
    """Levelled sorted runs of line counts below ``path``, and the keys that ``min_docs`` documents hold."""

    def __init__(self, spark: SparkSession, path: str, min_docs: int, fanout: int = 4):
        self.spark, self.path, self.min_docs, self.fanout = spark, path.rstrip("/"), min_docs, fanout
        self.levels: list[list[str]] = [[]]
        self.common_keys: list[str] = []
        self._written = 0

    def _write(self, rows: DataFrame) -> str:
        run = f"{self.path}/run-{self._written:05d}"
        self._written += 1
        rows.sortWithinPartitions("key").write.parquet(run)
        return run

    def _counts(self, runs: list[str]) -> DataFrame:
        """(key, docs) over ``runs``."""
        if not runs:
            return self.spark.createDataFrame([], "key long, docs long")
        return self.spark.read.schema("key long, docs long").parquet(*runs).groupBy("key").agg(F.sum("docs").alias("docs"))

    def add(self, lines: DataFrame) -> None:
        """Add a batch of ``document_lines``, then merge the levels that are full."""
        batch = lines.select(F.explode("keys").alias("key")).groupBy("key").agg(F.count("*").alias("docs"))
        batch = batch.join(self.common(), "key", "left_anti")
        earlier = self._counts([run for level in self.levels for run in level]).withColumnRenamed("docs", "earlier")
        counted = f"{self.path}/batch-{self._written:05d}"
        total = F.col("docs") + F.coalesce("earlier", F.lit(0))
        (batch.join(earlier, "key", "left").select("key", "docs", (total >= self.min_docs).alias("common")).write.partitionBy("common").parquet(counted))
        counted = self.spark.read.schema("key long, docs long, common boolean").parquet(counted)
        self.common_keys.append(self._write(counted.where("common").select("key")))
        self.levels[0].append(self._write(counted.where("not common").select("key", "docs")))
        level = 0
        while len(self.levels[level]) >= self.fanout:
            full, self.levels[level] = self.levels[level], []
            self.levels += [[]] * (level + 1 == len(self.levels))
            self.levels[level + 1].append(self._write(self._counts(full).join(self.common(), "key", "left_anti")))
            level += 1

    def common(self) -> DataFrame:
        """Keys that the batches so far hold in ``min_docs`` documents or more, each once."""
        return self.spark.read.schema("key long").parquet(*self.common_keys) if self.common_keys else self.spark.createDataFrame([], "key long")


def drop_lines(docs: DataFrame, lines: DataFrame, common: DataFrame, min_chars: int = 1,
               id_col: str = "doc_id", text_col: str = "text", carry: str | None = None) -> DataFrame:
    r"""(doc_id, text, n_lines, n_dropped[, carried]): each document without its lines in ``common``.

    ``lines`` are the documents' ``document_lines``. Lines that stay are joined by \n;
    n_lines counts those before dropping. ``carry`` names a column to pass through as ``carried``.
    """
    common = F.broadcast(common) if common.count() <= BROADCAST_KEYS else common
    found = (lines.select("doc_id", F.explode("keys").alias("key")).join(common, "key", "left_semi")
             .groupBy("doc_id").agg(F.collect_set("key").alias("drop")))
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"),
                       *([F.col(carry).alias("carried")] if carry else [])).where("doc_id is not null")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            drops = batch.column(2)
            texts, n_lines, n_dropped = [], [], []
            for a, b in row_chunks(offsets):
                part = data[offsets[a]:offsets[b]]
                starts, ends, row_at, key, counts = _line_keys(part, offsets[a:b + 1] - offsets[a], min_chars)
                whole = part.tobytes()
                for row, i, j in zip(range(a, b), row_at[:-1], row_at[1:], strict=True):
                    n_lines.append(j - i)
                    if not drops[row].is_valid:
                        n_dropped.append(0)
                        texts.append(whole[starts[i]:ends[j - 1]])
                        continue
                    stay = ~(counts[i:j] & np.isin(key[i:j], drops[row].values.to_numpy()))
                    n_dropped.append(j - i - int(stay.sum()))
                    texts.append(b"\n".join(whole[s:e] for s, e in zip(starts[i:j][stay], ends[i:j][stay], strict=True)))
            yield pa.record_batch([batch.column(0), pa.array(texts, pa.binary()).cast(pa.string()),
                                   pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64()), *batch.columns[3:]],
                                  ["doc_id", "text", "n_lines", "n_dropped", *["carried"] * bool(carry)])

    schema = T.StructType().add("doc_id", "long").add("text", "string").add("n_lines", "long").add("n_dropped", "long")
    if carry:
        schema.add("carried", rows.schema["carried"].dataType)
    return rows.join(found, "doc_id", "left").select("doc_id", "text", "drop", *rows.columns[2:]).mapInArrow(clean, schema)


def remove_common_lines(spark: SparkSession, docs: DataFrame, min_docs: int = 10, min_chars: int = 1,
                        batches: int = 4, id_col: str = "doc_id", text_col: str = "text", carry: str | None = None) -> DataFrame:
    """Drop every line that at least ``min_docs`` documents of ``docs`` share.

    The documents' line keys are written once; they enter the runs in ``batches`` by id.
    """
    folder = scratch_path(spark, "lines")
    batch = F.pmod(F.xxhash64("doc_id"), F.lit(batches)).alias("batch")
    document_lines(docs, min_chars, id_col, text_col).groupBy("doc_id").agg(
        F.array_distinct(F.flatten(F.collect_list("keys"))).alias("keys")).select("doc_id", "keys", batch).write.partitionBy("batch").parquet(f"{folder}/keys")
    lines = spark.read.schema("doc_id long, keys array<long>, batch int").parquet(f"{folder}/keys")
    runs = LineRuns(spark, f"{folder}/runs", min_docs, fanout=batches)
    for k in range(batches):
        runs.add(lines.where(F.col("batch") == k))
    return drop_lines(docs, lines, runs.common(), min_chars, id_col, text_col, carry)
