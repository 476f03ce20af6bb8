"""Packing of tokenized documents into training sequences of a fixed length.

Documents are tokenized and closed with an end token; only documents longer than a sequence
are cut. Which pieces share a sequence depends on their lengths alone, and there are at most
``capacity`` different lengths. So the driver plans over the counts per length (a bounded
table, however many documents there are), and each piece finds its place by its length and
its number among the pieces of that length.

The plan fills sequences in two steps. Pieces above a third of the capacity fit at most
twice into a sequence, so each, from the longest down, is matched with the longest other
such piece that still fits. Smaller pieces, from the longest down, then go where they leave
the smallest gap.

Null and empty texts are the end token alone. Every row is packed, also one without an id
or one that repeats another. Other columns are ignored.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmold.llm.hashing import piece_hashes, row_chunks, text_bytes
from starmold.session import scratch_path

#: Distinct stretches of text whose token ids a Python worker remembers.
REMEMBERED = 500_000

#: Pieces of one length that are numbered together, about.
CHUNK_ROWS = 10_000


def _breaks(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Starts of stretches that byte-level BPE tokenizes alike alone and in their text.

    Its split pattern always begins a new piece at a single space between two characters that
    aren't white space. A neighbour counts only if it is printable ASCII or in U+00C0-U+00FF.
    """
    solid = (data > 32) & (data < 127)
    before = solid.copy()
    before[1:] |= data[:-1] == 0xC3
    after = solid | (data == 0xC3)
    cut = np.zeros(len(data), bool)
    cut[1:-1] = (data[1:-1] == 32) & before[:-2] & after[2:]
    cut[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
    return np.flatnonzero(cut)


#: How byte-level BPE splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_vocabulary(tokenizer_json: str) -> dict[bytes, int]:
    """The vocabulary of a byte-level BPE definition, by the bytes of each token.

    Token ids must be in the order of the merges, as they are in vocabularies trained that way.
    """
    model = json.loads(tokenizer_json)["model"]
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that the file writes as themselves
    byte = {chr(b): b for b in shown} | {chr(256 + n): b for n, b in enumerate(b for b in range(256) if b not in shown)}
    merged = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
    if merged != sorted(merged):
        raise ValueError("the token ids are not in the order of the merges")
    return {bytes(byte[c] for c in token): n for token, n in model["vocab"].items() if all(c in byte for c in token)}


def added_tokens(tokenizer_json: str) -> dict[str, int]:
    """Strings that the definition takes as one token wherever they stand in a text, with their ids."""
    added = json.loads(tokenizer_json).get("added_tokens") or []
    if any(t["single_word"] or t["lstrip"] or t["rstrip"] or re.search(r"\s", t["content"]) for t in added):
        raise ValueError("added tokens that hold or take in white space, or stand as whole words only, are not supported")
    return {t["content"]: t["id"] for t in added}


#: Takes texts to the ids of them all in turn, and how many each has.
Encode = Callable[[list[str]], tuple[np.ndarray, np.ndarray]]


def merging_encoder(tokenizer_json: str) -> Encode:
    """Token ids by merging pairs in the order of their ranks."""
    added = added_tokens(tokenizer_json)
    tokenizer = tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=byte_vocabulary(tokenizer_json), special_tokens=added)
    has_added = re.compile("|".join(map(re.escape, added)) or "(?!)").search

    def encode(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [tokenizer.encode(x, allowed_special="all") if has_added(x) else tokenizer.encode_ordinary(x) for x in texts]
        count = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.uint32, int(count.sum())), count

    return encode


class FastTokens:
    """Token ids of whole texts; repeated stretches of text are tokenized once."""

    def __init__(self, encode: Encode, remembered: int = REMEMBERED):
        self.encode, self.remembered = encode, remembered
        self._forget()

    def _forget(self) -> None:
        self.keys, self.first, self.count = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _learn(self, keys: np.ndarray, texts: list[str]) -> None:
        ids, count = self.encode(texts)
        first = len(self.ids) + np.cumsum(count) - count
        self.ids = np.concatenate([self.ids, ids])
        order = np.argsort(all_keys := np.concatenate([self.keys, keys]), kind="stable")
        self.keys = all_keys[order]
        self.first, self.count = np.concatenate([self.first, first])[order], np.concatenate([self.count, count])[order]

    def of(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all rows in turn, and the n + 1 offsets of the rows among them."""
        starts = _breaks(data, offsets)
        if not len(starts):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        ends = np.append(starts[1:], len(data))
        keys, one, which = np.unique(piece_hashes(data, starts, ends, match_case=True), return_index=True, return_inverse=True)
        if len(self.keys) > self.remembered:
            self._forget()
        at = np.searchsorted(self.keys, keys)
        new = np.ones(len(keys), bool)
        new[at < len(self.keys)] = self.keys[at[at < len(self.keys)]] != keys[at < len(self.keys)]
        if new.any():
            whole = data.tobytes()
            self._learn(keys[new], [whole[starts[i]:ends[i]].decode() for i in one[new]])
            at = np.searchsorted(self.keys, keys)
        first, count = self.first[at][which], self.count[at][which]
        total = np.concatenate([[0], np.cumsum(count)])
        ids = self.ids[np.repeat(first - total[:-1], count) + np.arange(total[-1])]
        return ids, total[np.searchsorted(starts, offsets)]


@lru_cache(maxsize=1)
def _tokens(tokenizer_json: str) -> FastTokens:
    """One for all tasks of a Python worker."""
    return FastTokens(merging_encoder(tokenizer_json))


def token_pieces(docs: DataFrame, tokenizer_json: str, capacity: int = 1024, end_id: int = 2, with_ids: bool = True,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32[, ids]): each document's tokens, in pieces that fit.

    Only documents longer than ``capacity`` are cut, into full pieces after a first one that
    takes the rest. ids_crc32 is the CRC-32 of the ids as little-endian unsigned 32-bit numbers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _tokens(tokenizer_json)
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            for a, b in row_chunks(offsets):
                ids, at = tokens.of(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
                row, piece, start, length, crc, kept = [], [], [], [], [], []
                for k in range(b - a):
                    own = np.append(ids[at[k]:at[k + 1]], np.uint32(end_id)).astype("<u4")
                    cuts = [0, *range((len(own) - 1) % capacity + 1, len(own) + 1, capacity)]
                    for n, (i, j) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
                        row.append(a + k)
                        piece.append(n)
                        start.append(i)
                        length.append(j - i)
                        crc.append(zlib.crc32(own[i:j].tobytes()))
                        if with_ids:
                            kept.append(own[i:j].astype(np.int32))
                columns = [batch.column(0).take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                           pa.array(length, pa.int64()), pa.array(crc, pa.int64())] + [pa.array(kept, pa.list_(pa.int32()))] * with_ids
                yield pa.record_batch(columns, ["doc_id", "piece", "start", "length", "ids_crc32", "ids"][:len(columns)])

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(read, schema)


def plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Places for ``counts`` pieces of each length, as runs of equal placements.

    A run (length, first, count, sequence, each, offset) says: the pieces of that length
    numbered from ``first`` go, ``each`` at a time, into the sequences from ``sequence`` on,
    side by side from ``offset``.
    """
    left, given, runs, sequences = dict(counts), dict.fromkeys(counts, 0), [], 0
    gaps: dict[int, list[tuple[int, int]]] = {}  # gap: (first sequence, how many)

    def put(length: int, count: int, sequence: int, each: int, offset: int) -> None:
        runs.append((length, given[length], count, sequence, each, offset))
        given[length] += count
        left[length] -= count

    def leave(gap: int, sequence: int, count: int) -> None:
        if gap and count:
            gaps.setdefault(gap, []).append((sequence, count))

    large = sorted((x for x in counts if 3 * x > capacity), reverse=True)
    for length in large:
        while left[length]:
            other = next((x for x in large if x <= capacity - length and left[x] > (x == length)), None)
            n = left[length] if other is None else left[length] // 2 if other == length else min(left[length], left[other])
            put(length, n, sequences, 1, 0)
            if other:
                put(other, n, sequences, 1, length)
            leave(capacity - length - (other or 0), sequences, n)
            sequences += n
    for length in sorted((x for x in counts if 3 * x <= capacity), reverse=True):
        while left[length]:
            gap = min((x for x in gaps if x >= length), default=capacity)
            each = gap // length
            wanted = -(-left[length] // each)
            if gap in gaps:
                sequence, there = gaps[gap].pop()
                if not gaps[gap]:
                    del gaps[gap]
            else:
                sequence, there = sequences, wanted
                sequences += wanted
            n = min(there, wanted)
            filled = min(n * each, left[length])
            leave(gap, sequence + n, there - n)
            put(length, filled, sequence, each, capacity - gap)
            leave(gap - each * length, sequence, filled // each)
            leave(gap - filled % each * length, sequence + n - 1, int(filled % each > 0))
    return runs


def pack(spark: SparkSession, pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """``pieces`` with the sequence_id and offset of each.

    ``pieces`` has the columns of ``token_pieces`` and is read several times, so it should be a stored
    table. Full pieces need no partner and get sequences of their own, with numbers below 0. Those of
    one other length are numbered in chunks, as many as their count asks for.
    """
    full = F.col("length") == capacity
    alone = pieces.where(full).select(*pieces.columns, (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    per_length = {r.length: r.n for r in pieces.where(~full).groupBy("length").agg(F.count("*").alias("n")).collect()}  # at most one row a length
    chunks = spark.createDataFrame([(length, 1 + n // CHUNK_ROWS) for length, n in per_length.items()], "length long, chunks long")
    runs = spark.createDataFrame(plan(per_length, capacity),
                                 "run_length long, lowest long, pieces long, sequence long, each long, run_offset long")
    chunked = (pieces.where(~full).join(F.broadcast(chunks), "length")
               .withColumn("chunk", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), "chunks")).drop("chunks"))
    counts = chunked.groupBy("length", "chunk").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("chunk")) - F.col("n")
    order = Window.partitionBy("length", "chunk").orderBy("doc_id", "piece", "start", "ids_crc32")
    numbered = (chunked.withColumn("row", F.row_number().over(order))
                .join(F.broadcast(counts.withColumn("before", before).drop("n")), ["length", "chunk"])  # a row for each length and CHUNK_ROWS pieces
                .withColumn("number", F.col("before") + F.col("row") - 1))
    nth = F.col("number") - F.col("lowest")
    shared = (numbered.join(F.broadcast(runs), (F.col("length") == F.col("run_length")) & (nth >= 0) & (nth < F.col("pieces")))
              .select(*pieces.columns, (F.col("sequence") + F.floor(nth / F.col("each"))).alias("sequence_id"),
                      (F.col("run_offset") + nth % F.col("each") * F.col("length")).alias("offset")))
    return shared.unionByName(alone)


def pack_documents(spark: SparkSession, docs: DataFrame, tokenizer_json: str, capacity: int = 1024, end_id: int = 2,
                   with_ids: bool = True, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenize ``docs`` once, store the pieces, and give each its place in a sequence."""
    path = scratch_path(spark, "pieces")
    token_pieces(docs, tokenizer_json, capacity, end_id, with_ids, id_col, text_col).write.parquet(path)
    return pack(spark, spark.read.parquet(path), capacity)
