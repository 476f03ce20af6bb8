"""Removal of long byte strings that occur earlier in the corpus.

Every byte covered by a string of ``length`` bytes that also starts earlier (in a document with
a smaller id, or further up in the same one) is removed. That is exact, and it is done without
sorting the suffixes of the whole corpus:

1. Each window of ``length`` bytes has an anchor: of the shorter strings in it, the one with the
   smallest hash. Equal windows have equal anchors, and neighbouring windows mostly share one,
   so a document has about one anchor in 35 bytes. Only anchors that occur twice matter.
2. These are sent, with the text around them, to the shard of their anchor. There the suffixes
   that start at the anchors are sorted, with the length of the common prefix of neighbours. The
   order of the suffixes that start one byte further left is induced from it, again and again,
   until all windows are covered; windows are equal where the common prefix is long enough.
3. In each class of equal windows, all but the first are removed.

A task settles equal surroundings that it meets itself before they are sent, so what a shard
compares in memory grows with the tasks, not with the documents that share a passage. Documents with equal texts are one document in all this: the one with the smallest
id is judged, and of the others every byte is removed, if there are ``length`` or more.

Rows without an id are left out; null texts are empty. Rows that repeat id and text are one
document, and each is returned with the same result. Different texts with one id are documents
of their own, in the order of their hashes. Other columns are ignored.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmold.llm.hashing import buffer_bytes, piece_hashes, row_chunks, text_bytes
from starmold.session import scratch_path

#: Bytes of an anchor.
ANCHOR = 32

#: Different surroundings of anchors that a task remembers.
REMEMBERED = 100_000

#: Rows of a shard whose texts are compared at a time.
ROWS_AT_ONCE = 100_000


def _sliding_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """Where the smallest of each ``width`` neighbouring values is; of equal ones, the first.

    The values are cut into blocks of ``width``. A window is the end of one block and the
    beginning of the next, and the minima of all such ends and beginnings are running ones.
    """
    n = len(values) - width + 1
    blocks = np.full((-(-len(values) // width), width), np.iinfo(np.uint64).max)
    blocks.ravel()[:len(values)] = values
    place = np.arange(blocks.size).reshape(blocks.shape)
    ahead, back = np.minimum.accumulate(blocks, axis=1), np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1]
    lower = np.ones(blocks.shape, bool)
    lower[:, 1:] = blocks[:, 1:] < ahead[:, :-1]
    ahead_at = np.maximum.accumulate(np.where(lower, place, 0), axis=1).ravel()
    lower[:, -1] = True
    lower[:, :-1] = blocks[:, :-1] <= back[:, 1:]
    back_at = np.minimum.accumulate(np.where(lower, place, blocks.size)[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.where(back.ravel()[:n] <= ahead.ravel()[width - 1:width - 1 + n], back_at[:n], ahead_at[width - 1:width - 1 + n])


def anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Row, hash and place of each anchor, and the first and last window that it stands for."""
    nothing = np.zeros(0, np.int64)
    if len(data) < length:
        return nothing, nothing, nothing, nothing, nothing
    starts = np.arange(len(data) - ANCHOR + 1)
    hashes = piece_hashes(data, starts, starts + ANCHOR, match_case=True)
    place = _sliding_argmin(hashes, length - ANCHOR + 1)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(place)]
    window = np.flatnonzero(np.arange(len(place)) + length <= offsets[1:][row])
    if not len(window):
        return nothing, nothing, nothing, nothing, nothing
    new = np.ones(len(window), bool)
    new[1:] = (place[window[1:]] != place[window[:-1]]) | (row[window[1:]] != row[window[:-1]])
    first = window[new]
    last = window[np.append(np.flatnonzero(new)[1:], len(window)) - 1]
    return row[first], hashes[place[first]].view(np.int64), place[first], first, last


def _chunks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    data, offsets = text_bytes(texts)
    for a, b in row_chunks(offsets):
        yield a, data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]


def _repeated_anchors(texts: DataFrame, length: int) -> DataFrame:
    """(text, keys): for each distinct text (by hash) its anchors that occur twice or more."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            names = batch.column(0).to_numpy()
            for a, data, offsets in _chunks(batch.column(1)):
                row, key, *_ = anchors(data, offsets, length)
                own = names[a:a + len(offsets) - 1]
                new = np.array([not (x in seen or seen.add(x)) for x in own.tolist()], bool)
                pairs, times = np.unique(np.column_stack([own[row][new[row]], key[new[row]]]), axis=0, return_counts=True)
                pairs = np.repeat(pairs, np.minimum(times, 2), axis=0)  # twice says that it is repeated
                yield pa.record_batch([pa.array(pairs[:, 1]), pa.array(pairs[:, 0])], ["key", "hash"])

    by_key = Window.partitionBy("key").orderBy("hash")
    return (texts.select("hash", "text").mapInArrow(read, "key long, hash long")
            .withColumn("before", F.lag("hash").over(by_key)).withColumn("after", F.lead("hash").over(by_key))
            .where("before is not null or after is not null").groupBy("hash").agg(F.collect_set("key").alias("keys")))


def _surroundings(texts: DataFrame, length: int) -> DataFrame:
    """The windows around the anchors in ``keys``: as text, with the bytes before the anchor.

    Where a task has met the same surroundings earlier in the order of documents, all their bytes
    occur earlier. Such a row has no text but the span's ``end``, so a passage that very many
    documents share reaches the comparison a few times only.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[tuple[int, int]] = set()
        earliest: dict[tuple[int, bytes], tuple[int, int, int]] = {}
        for batch in batches:
            ids, keys, names = batch.column(0).to_numpy(), batch.column(2), batch.column(3).to_numpy()
            for a, data, offsets in _chunks(batch.column(1)):
                row, key, place, first, last = anchors(data, offsets, length)
                wanted = np.zeros(len(row), bool)
                at = np.searchsorted(row, np.arange(len(offsets)))
                for k, (i, j) in enumerate(zip(at[:-1], at[1:], strict=True)):
                    if i < j and (own := (int(ids[a + k]), int(names[a + k]))) not in seen:
                        seen.add(own)
                        wanted[i:j] = np.isin(key[i:j], keys[a + k].values.to_numpy())
                row, key, place, first, last = (x[wanted] for x in (row, key, place, first, last))
                whole = data.tobytes()
                around: list[bytes | None] = [whole[i:j] for i, j in zip(first.tolist(), (last + length).tolist(), strict=True)]
                before, start, end = place - first, first - offsets[row], last + length - offsets[row]
                known = np.zeros(len(row), bool)
                for n, at_here in enumerate(zip(ids[a + row].tolist(), names[a + row].tolist(), start.tolist(), strict=True)):
                    same = int(before[n]), around[n]
                    if (other := earliest.get(same)) is not None and other < at_here:
                        around[n], known[n] = None, True
                    elif other is not None or len(earliest) < REMEMBERED:
                        earliest[same] = at_here
                yield pa.record_batch([pa.array(key), pa.array(ids[a + row]), pa.array(start), pa.array(before), pa.array(around, pa.binary()), pa.array(names[a + row]),
                                       pa.array(end, mask=~known)], ["key", "doc_id", "start", "before", "around", "hash", "end"])

    return texts.mapInArrow(read, "key long, doc_id long, start long, before long, around binary, hash long, end long")


def later_windows(doc: np.ndarray, start: np.ndarray, before: np.ndarray, size: np.ndarray, left: np.ndarray, right: np.ndarray,
                  length: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Documents and starts of all windows that equal an earlier one.

    Each row is an anchor: ``start`` is its first window, ``before`` the bytes from there to the
    anchor, ``size`` the bytes of all its windows. ``right`` holds the text from the anchor on,
    ``left`` that before it, nearest byte first. Rows are in the order of documents and starts.
    """
    order = np.argsort(right.view(f"S{right.shape[1]}").ravel(), kind="stable")
    common = np.zeros(len(order), np.int64)  # bytes shared with the suffix sorted before
    for k in range(1, len(order), ROWS_AT_ONCE):
        same = right[order[k:k + ROWS_AT_ONCE]] == right[order[k - 1:k - 1 + ROWS_AT_ONCE][:len(order[k:k + ROWS_AT_ONCE])]]
        common[k:k + ROWS_AT_ONCE] = np.where(same.all(axis=1), same.shape[1], same.argmin(axis=1))
    nearest = before - (size - length)  # bytes between the last window's start and the anchor
    suffix, rows, prefix = np.empty(len(order), np.int64), np.arange(len(order)), np.zeros(len(order), np.int64)
    for back in range(int(before.max(initial=-1)) + 1):
        if back:  # suffixes one byte longer to the left: ordered by that byte, then as before
            stay = before[rows] >= back
            rows = rows[stay]
            prefix = np.unique(prefix[stay] * 256 + left[rows, back - 1], return_inverse=True)[1]
        suffix[order] = np.cumsum(common < length - back)
        here = nearest[rows] <= back
        own = rows[here]
        _, first = np.unique(suffix[own] * len(order) + prefix[here], return_index=True)
        later = np.ones(len(own), bool)
        later[first] = False
        yield doc[own[later]], (start + before)[own[later]] - back


def _later_spans(around: DataFrame, length: int) -> DataFrame:
    """(doc_id, hash, start, end): the bytes of windows that equal an earlier one, as spans by anchor shard."""
    reach = length - ANCHOR

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with tempfile.TemporaryFile() as left_file, tempfile.TemporaryFile() as right_file:
            columns = [[np.zeros(0, np.int64)] for _ in range(5)]
            for batch in batches:
                known = batch.column(6).is_valid()
                if known.true_count:
                    yield pa.record_batch([batch.column(k).filter(known) for k in (1, 5, 2, 6)], ["doc_id", "hash", "start", "end"])
                    batch = batch.filter(pc.invert(known))
                if batch.num_rows:
                    doc, start, before, name = (batch.column(k).to_numpy() for k in (1, 2, 3, 5))
                    data, offsets = buffer_bytes(batch.column(4))
                    size, anchor = np.diff(offsets), offsets[:-1] + before
                    at = anchor[:, None] + np.arange(length)
                    np.where(at < offsets[1:, None], data[np.minimum(at, len(data) - 1)], 0).astype(np.uint8).tofile(right_file)
                    at = anchor[:, None] - 1 - np.arange(reach)
                    np.where(at >= offsets[:-1, None], data[np.maximum(at, 0)], 0).astype(np.uint8).tofile(left_file)
                    for column, values in zip(columns, (doc, start, before, size, name), strict=True):
                        column.append(values)
            doc, start, before, size, name = map(np.concatenate, columns)
            if not len(doc):
                return
            left_file.flush()
            right_file.flush()
            right = np.memmap(right_file, np.uint8, "r", shape=(len(doc), length))
            left = np.memmap(left_file, np.uint8, "r", shape=(len(doc), reach))
            order = np.lexsort((start, name, doc))
            new = np.ones(len(order), bool)
            new[1:] = (np.diff(doc[order]) != 0) | (np.diff(name[order]) != 0)
            text, ids, names = np.cumsum(new) - 1, doc[order][new], name[order][new]
            new[1:] |= np.diff(start[order]) != 0  # a repeated row has the same anchors again
            text, order = text[new], order[new]
            found = list(later_windows(text, start[order], before[order], size[order], left[order], right[order], length))
        text, start = (np.concatenate(x) for x in zip(*found, strict=True))
        order = np.lexsort((start, text))
        text, start = text[order], start[order]
        new = np.ones(len(text), bool)
        new[1:] = (text[1:] != text[:-1]) | (start[1:] > start[:-1] + length)
        last = np.append(np.flatnonzero(new)[1:], len(text)) - 1 if len(text) else np.zeros(0, np.int64)
        yield pa.record_batch([pa.array(ids[text[new]]), pa.array(names[text[new]]), pa.array(start[new]), pa.array(start[last] + length)],
                              ["doc_id", "hash", "start", "end"])

    spread = F.when(F.col("end").isNotNull(), F.xxhash64("doc_id", "start"))  # what needs no comparison goes anywhere
    return around.repartition("key", spread).mapInArrow(read, "doc_id long, hash long, start long, end long")


def remove_repeated_text(spark: SparkSession, docs: DataFrame, length: int = 100, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, kept, n_bytes, n_spans): each document's bytes without those that occur earlier.

    ``kept`` is binary, since a span may end within a character; n_bytes counts the bytes before
    removal and n_spans the maximal removed runs.
    """
    if length <= ANCHOR:
        raise ValueError(f"length must be over {ANCHOR}")
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), text.alias("text"), F.xxhash64(text).alias("hash")).where("doc_id is not null")
    folder = scratch_path(spark, "repeated")
    texts.select("doc_id", "hash", F.unhex(F.md5("text")).alias("digest"), F.octet_length("text").alias("size")).write.parquet(f"{folder}/texts")
    known = spark.read.parquet(f"{folder}/texts").where(F.col("size") >= length)
    originals = known.groupBy("digest", "hash").agg(F.min("doc_id").alias("original"), F.count("*").alias("n"))
    copies = (known.join(originals.where("n > 1"), ["digest", "hash"]).where("doc_id != original")
              .select("doc_id", "hash", F.lit(0).cast("long").alias("start"), F.col("size").cast("long").alias("end")))

    _repeated_anchors(texts, length).write.parquet(f"{folder}/anchors")
    keys = spark.read.schema("hash long, keys array<long>").parquet(f"{folder}/anchors").join(originals, "hash").select(F.col("original").alias("doc_id"), "hash", "keys")
    around = _surroundings(texts.join(keys, ["doc_id", "hash"]).select("doc_id", "text", "keys", "hash"), length)
    _later_spans(around, length).unionByName(copies).write.parquet(f"{folder}/spans")
    spans = spark.read.schema("doc_id long, hash long, start long, end long").parquet(f"{folder}/spans")
    spans = spans.groupBy("doc_id", "hash").agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, sizes, runs = [], [], []
            for text, found in zip(batch.column(1), batch.column(2), strict=True):
                whole = text.as_py().encode()
                at, parts, end = 0, [], -1
                for span in found.as_py() or ():
                    if span["start"] > end:
                        parts.append(whole[at:span["start"]])
                        runs.append(len(kept))
                    end = at = max(end, span["end"])
                kept.append(b"".join(parts) + whole[at:])
                sizes.append(len(whole))
            n_spans = np.bincount(np.array(runs, np.int64), minlength=len(kept))
            yield pa.record_batch([batch.column(0), pa.array(kept, pa.binary()), pa.array(sizes, pa.int64()), pa.array(n_spans, pa.int64())],
                                  ["doc_id", "kept", "n_bytes", "n_spans"])

    return texts.join(spans, ["doc_id", "hash"], "left").select("doc_id", "text", "spans").mapInArrow(cut, "doc_id long, kept binary, n_bytes long, n_spans long")
