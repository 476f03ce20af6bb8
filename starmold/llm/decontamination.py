"""Search for benchmark items in training documents.

The benchmark items form an inverted index with BM25 weights, each scaled by its item's score
for its own text, so that 1 means every word of the item is there. Every passage of every
document is a query (windows twice as long as the longest item, overlapping by half), and all
items that score above a threshold are retrieved, not a top few. As in WAND, upper bounds
decide what is scored: a passage needs a word that lifts it over what common words can reach
together, then a block of items whose best weights add up to the threshold, and only then are
the items of that block scored. A retrieved item counts as found when the document repeats
enough of the five-word runs of its question and of its answer. A part of fewer words is one run,
which the document must hold as it is.

Items without id or words can't be found; an item listed twice is reported once. Documents
without an id are left out; a repeated one is reported for each row. Null texts hold nothing.
Other columns are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmold.llm.hashing import NOT_ALNUM, shingles, words_of

#: Benchmark items in one index; a larger benchmark is searched in several passes.
ITEMS_AT_ONCE = 20_000

#: Items that share an upper bound.
BLOCK = 16

#: Words in a run that question or answer must share with the document.
RUN = 5


@dataclass
class BenchmarkIndex:
    """Postings by term (``at`` holds their n + 1 offsets), for items and for blocks of items."""

    terms: np.ndarray
    essential: np.ndarray
    item_at: np.ndarray
    item: np.ndarray
    item_weight: np.ndarray
    block_at: np.ndarray
    block: np.ndarray
    block_weight: np.ndarray
    questions: list[tuple[int, np.ndarray]]
    answers: list[tuple[int, np.ndarray]]
    ids: np.ndarray
    longest: int


def _text_words(text: str) -> np.ndarray:
    return next(words_of(pa.array([text]), NOT_ALNUM))[1]


def _runs(words: np.ndarray, size: int) -> np.ndarray:
    return np.unique(shingles(words, np.array([0, len(words)]), size)[0])


def _part(words: np.ndarray) -> tuple[int, np.ndarray]:
    """The words in a run and the runs of a question or answer."""
    size = min(RUN, len(words))
    return size, _runs(words, size)


def _answer_words(text: str, words: int) -> int:
    """Words in the last sentence or line, but no fewer than make a run."""
    parts = [n for n in (len(_text_words(x)) for x in re.split(r"[.?!]\s+|\n+", text)) if n]
    return min(words, max(RUN, parts[-1]))


def build_index(items: list[tuple[int, str]], threshold: float, k1: float = 1.2, b: float = 0.75) -> BenchmarkIndex | None:
    """The index of (id, text) items; None if none has words."""
    kept = [(i, text, words) for i, text in items if text and len(words := _text_words(text))]
    if not kept:
        return None
    lengths = np.array([len(w) for *_, w in kept])
    per_item = [np.unique(w, return_counts=True) for *_, w in kept]
    item = np.repeat(np.arange(len(kept)), [len(t) for t, _ in per_item])
    terms, term = np.unique(np.concatenate([t for t, _ in per_item]), return_inverse=True)
    tf, df = np.concatenate([c for _, c in per_item]).astype(float), np.bincount(term)
    weight = np.log1p((len(kept) - df[term] + 0.5) / (df[term] + 0.5)) * tf * (k1 + 1) / (tf + k1 * (1 - b + b * lengths[item] / lengths.mean()))
    weight /= np.bincount(item, weight)[item]
    order = np.lexsort((item, term))
    term, item, weight = term[order], item[order], weight[order]
    # From the commonest word on: those which together stay below the threshold in every item.
    rank = np.empty(len(terms), np.int64)
    rank[np.argsort(-df, kind="stable")] = np.arange(len(terms))
    by_rank = np.lexsort((rank[term], item))
    sums = np.cumsum(weight[by_rank])
    first = np.searchsorted(item[by_rank], np.arange(len(kept)))
    reached = sums - (sums[first] - weight[by_rank][first])[item[by_rank]] >= threshold - 1e-6
    essential = rank >= rank[term][by_rank][reached].min()
    pair, pair_of = np.unique(term * (len(kept) // BLOCK + 1) + item // BLOCK, return_inverse=True)
    most = np.zeros(len(pair))
    np.maximum.at(most, pair_of, weight)
    cut = [len(w) - _answer_words(text, len(w)) for _, text, w in kept]
    return BenchmarkIndex(
        terms, essential, np.searchsorted(term, np.arange(len(terms) + 1)), item, weight,
        np.searchsorted(pair // (len(kept) // BLOCK + 1), np.arange(len(terms) + 1)), pair % (len(kept) // BLOCK + 1), most,
        [_part(w[:c] if c else w) for (*_, w), c in zip(kept, cut, strict=True)],
        [_part(w[c:]) for (*_, w), c in zip(kept, cut, strict=True)], np.array([i for i, *_ in kept], np.int64), int(lengths.max()))


def _sums(query: np.ndarray, term: np.ndarray, at: np.ndarray, target: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, ...]:
    """Add up the postings of (query, term) pairs: queries, targets and their sums."""
    n = at[term + 1] - at[term]
    posting = np.repeat(at[term] - np.cumsum(n) + n, n) + np.arange(n.sum())
    width = int(target.max()) + 1
    pair, of = np.unique(np.repeat(query, n) * width + target[posting], return_inverse=True)
    return pair // width, pair % width, np.bincount(of, weight[posting], len(pair))


def search(index: BenchmarkIndex, words: np.ndarray, row_at: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of text, items and best scores of all passages that reach ``threshold``."""
    nothing = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    term = np.minimum(np.searchsorted(index.terms, words), len(index.terms) - 1)
    place = np.flatnonzero(index.terms[term] == words)
    term = term[place]
    if not len(term):
        return nothing
    row = np.searchsorted(row_at, place, "right") - 1
    halves = np.concatenate([[0], np.cumsum(np.diff(row_at) // index.longest + 2)])  # half windows; one more parts the rows
    half = halves[row] + (place - row_at[row]) // index.longest + 1
    alive = np.zeros(halves[-1] + 1, bool)
    alive[half[index.essential[term]]] = True
    window = np.concatenate([half, half - 1])  # each half belongs to two windows
    live = (alive[:-1] | alive[1:])[window]
    pair = np.unique(window[live] * len(index.terms) + np.concatenate([term, term])[live])
    if not len(pair):
        return nothing
    window, term = pair // len(index.terms), pair % len(index.terms)
    in_window, block, bound = _sums(window, term, index.block_at, index.block, index.block_weight)
    blocks = int(index.block.max()) + 1
    good = (in_window * blocks + block)[bound >= threshold - 1e-6]
    hopeful = np.isin(window, good // blocks)
    if not hopeful.any():
        return nothing
    in_window, item, score = _sums(window[hopeful], term[hopeful], index.item_at, index.item, index.item_weight)
    hit = (score >= threshold - 1e-6) & np.isin(in_window * blocks + item // BLOCK, good)
    row = np.searchsorted(halves, in_window[hit], "right") - 1
    pair, of = np.unique(row * len(index.ids) + item[hit], return_inverse=True)
    best = np.zeros(len(pair))
    np.maximum.at(best, of, score[hit])
    return pair // len(index.ids), pair % len(index.ids), best


def find_benchmark_items(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, threshold: float = 0.5, overlap: float = 0.5,
                         id_col: str = "doc_id", text_col: str = "text", items_at_once: int = ITEMS_AT_ONCE) -> DataFrame:
    """(doc_id, item_id, score, question_overlap, answer_overlap) of each item found in a document.

    ``threshold`` is the least share of the item's own BM25 score, ``overlap`` the least share of
    the runs of its question and of its answer (its last sentence) that the document repeats.
    """
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text")).dropna().dropDuplicates(["item_id", "text"])
    passes = max(1, -(-items.count() // items_at_once))
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).where("doc_id is not null")

    def one_pass(n: int) -> DataFrame:
        own = items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == n).orderBy("item_id", "text")
        shared = spark.sparkContext.broadcast(build_index([tuple(r) for r in own.collect()], threshold))  # items_at_once or so

        def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = shared.value
            for batch in batches:
                out: list[tuple[int, int, float, float, float]] = []
                for first, words, at in words_of(batch.column(1), NOT_ALNUM) if index else ():
                    for row, item, score in zip(*search(index, words, at, threshold), strict=True):
                        parts = index.questions[item], index.answers[item]
                        runs = {size: _runs(words[at[row]:at[row + 1]], size) for size in {size for size, _ in parts}}
                        shares = [float(np.isin(part, runs[size]).mean()) for size, part in parts]
                        if min(shares) >= overlap:
                            out.append((first + int(row), int(index.ids[item]), float(score), *shares))
                columns = list(zip(*out, strict=True)) or [[]] * 5
                yield pa.record_batch([batch.column(0).take(pa.array(columns[0], pa.int64())), pa.array(columns[1], pa.int64()),
                                       *(pa.array(c, pa.float64()) for c in columns[2:])],
                                      ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"])

        return rows.mapInArrow(read, "doc_id long, item_id long, score double, question_overlap double, answer_overlap double")

    found = one_pass(0)
    for n in range(1, passes):
        found = found.unionByName(one_pass(n))
    return found
