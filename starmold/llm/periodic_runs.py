r"""Stretches of words that repeat with a period, found exactly in whole texts.

A run is a stretch of consecutive words with a smallest period q: words q apart are the same. It
has at least ``repeats`` periods and ``least`` words, and no neighbouring word extends it.

The words of many texts are compressed round by round into a grammar. A block step turns each
stretch of one repeated symbol into a symbol of its own; a pair step halves the alphabet at random
and joins neighbours from different halves. Equal stretches of words become equal symbols but for
a few at their ends. So how far two places read alike, forwards or backwards, takes a few
comparisons in each round: up while the symbols are equal, down where they differ.

A run of period p holds words p apart that agree for several periods on end. Comparing every
third period's first word with the one p words later therefore meets each run; over all p these
are about n log n comparisons. Where the words agree, the grammar gives the exact extent.

Words are sequences of anything but U+0020 and U+0009 to U+000D, compared exactly (by a 64-bit
hash). Null and empty texts have no words and no runs. Each row gives one row, also without an id
or when it repeats another. Other columns are ignored. A text is handled as a whole by one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmold.llm.hashing import mix, piece_hashes, row_chunks, text_bytes, word_bounds

RUNS = "array<struct<start:long,length:long,period:long>>"


def _spread(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For ``counts`` items in each group: each item's group, and its number within the group."""
    group = np.repeat(np.arange(len(counts)), counts)
    return group, np.arange(len(group)) - (np.cumsum(counts) - counts)[group]


class WordGrammar:
    """A run-length grammar over a sequence of symbols, where negative ones never join others.

    Symbols of all rounds stand in one array, the given sequence first. Each knows the symbol above
    that it is part of, the first and last symbols below that it is made of, how many words it covers,
    and how many equal symbols stand on its either side, itself included.
    """

    def __init__(self, symbols: np.ndarray):
        names = int(symbols.max(initial=0)) + 1
        size, base, steps = np.ones(len(symbols), np.int64), 0, 0
        # Below the given sequence there is nothing; places count from the start of the array.
        first = last = np.full(len(symbols), -1)
        rounds: list[tuple[np.ndarray, ...]] = []
        while True:
            n, blocks = len(symbols), steps % 2 == 0
            begins = np.ones(n, bool)
            if blocks:
                begins[1:] = (symbols[1:] != symbols[:-1]) | (symbols[1:] < 0)
            elif n > 1:
                right = (mix(symbols + (steps << 40)) & np.uint64(1)).astype(bool)
                begins[1:] = ~(~right[:-1] & right[1:] & (symbols[:-1] >= 0) & (symbols[1:] >= 0))
            at = np.flatnonzero(begins)
            count = np.diff(np.append(at, n))
            group = np.cumsum(begins) - 1
            ahead = (at + count)[group] - np.arange(n) if blocks else np.ones(n, np.int64)
            behind = np.arange(n) - at[group] + 1 if blocks else ahead
            done = len(at) == n and not np.any((symbols[1:] >= 0) & (symbols[:-1] >= 0))
            rounds.append((symbols, size, first, last, np.full(n, -1) if done else base + n + group, ahead, behind))
            if done:
                break
            new, joined = symbols[at], np.flatnonzero(count > 1)
            if len(joined):
                key = new[joined] * (n + names + 1) + (count[joined] if blocks else symbols[at[joined] + 1])
                _, which = np.unique(key, return_inverse=True)
                new[joined] = names + which
                names += int(which.max()) + 1
            first, last = base + at, base + at + count - 1
            size = np.add.reduceat(size, at) if n else size
            symbols, base, steps = new, base + n, steps + 1
        self.symbol, self.size, self.first, self.last, self.above, self.ahead, self.behind = (np.concatenate(x) for x in zip(*rounds, strict=True))

    def alike(self, a: np.ndarray, b: np.ndarray, backwards: bool = False) -> np.ndarray:
        """How many words are the same from places a and b on, each included. Places lie apart,
        and a negative symbol stands at both ends of every text."""
        edge, near, step = (self.last, self.behind, -1) if backwards else (self.first, self.ahead, 1)
        total, left, a, b = np.zeros(len(a), np.int64), np.arange(len(a)), a.copy(), b.copy()
        while len(left):
            same = (self.symbol[a] == self.symbol[b]) & (self.symbol[a] >= 0)
            up_a, up_b = self.above[a], self.above[b]
            rise = same & (up_a >= 0) & (edge[up_a] == a) & (edge[up_b] == b) & (self.symbol[up_a] == self.symbol[up_b])
            passed = np.minimum(near[a], near[b])
            total[left] += np.where(same & ~rise, passed * self.size[a], 0)
            on = same | (edge[a] >= 0)
            a, b = (np.where(rise, up, np.where(same, x + step * passed, edge[x])) for up, x in ((up_a, a), (up_b, b)))
            left, a, b = left[on], a[on], b[on]
        return total


def runs_of(words: np.ndarray, row_at: np.ndarray, repeats: int = 4, least: int = 6) -> tuple[np.ndarray, np.ndarray]:
    """(row, start, length, period) of every run of every row, in this order; row r has the words row_at[r]:row_at[r + 1]."""
    count = np.diff(row_at)
    row_of, _ = _spread(count)
    ends = np.append(row_at[:-1], len(words)) + np.arange(len(row_at))  # one before each row and one at the end
    symbols = np.full(len(words) + len(row_at), -1)
    place = np.arange(len(words)) + row_of + 1
    symbols[place] = np.unique(words, return_inverse=True)[1]
    symbols[ends] = -1 - np.arange(len(ends))
    row, period = _spread(count // repeats)
    period += 1
    # Words a period apart agree over length - period words or more, so one in so many is compared.
    stride = np.maximum((repeats - 1) * period, least - period)
    which, nth = _spread(-(-(count[row] - period) // stride))
    at, period, row = row_at[row[which]] + nth * stride[which], period[which], row[which]
    hit = words[at] == words[at + period]
    at, period, row = place[at[hit]], period[hit], row[hit]
    grammar = WordGrammar(symbols)
    back = grammar.alike(at, at + period, backwards=True)
    length = back + grammar.alike(at, at + period) - 1 + period
    start = at - back + 1 - place[np.minimum(row_at[row], len(words) - 1)] if len(words) else at
    keep = length >= np.maximum(repeats * period, least)
    found = np.stack([row, start, length, period], axis=1)[keep]
    found = found[np.lexsort((found[:, 3], found[:, 2], found[:, 1], found[:, 0]))]
    # A run is met again with multiples of its period; the same stretch then has the smallest one first.
    new = np.ones(len(found), bool)
    new[1:] = (found[1:, :3] != found[:-1, :3]).any(axis=1)
    found = found[new]
    return found[np.lexsort((found[:, 3], found[:, 1], found[:, 0]))]


def _covered(n: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of n places lie in any of the ranges."""
    return np.cumsum(np.bincount(starts, minlength=n + 1) - np.bincount(ends, minlength=n + 1))[:n] > 0


def find_runs(docs: DataFrame, repeats: int = 4, least: int = 6, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_words, runs, collapsed): each text's runs by start and period, and the text without repeats.

    ``collapsed`` joins with one space the words that remain when only the first period of each
    run is kept.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            for a, b in row_chunks(offsets):
                part, at = data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]
                starts, ends, row_at = word_bounds(part, at)
                runs = runs_of(piece_hashes(part, starts, ends, match_case=True), row_at, repeats, least)
                row, start, length, period = runs.T
                begin = row_at[row] + start
                kept = ~_covered(len(starts), begin + period, begin + length)
                starts, ends = starts[kept], ends[kept]
                kept_at = np.append(0, np.cumsum(kept))[row_at]
                inner = np.ones(len(ends), bool)  # a space follows each word but a row's last one
                inner[kept_at[1:][np.diff(kept_at) > 0] - 1] = False
                stays = _covered(len(part), starts, ends + inner)
                part = part.copy()
                part[ends[inner]] = 32
                text_at = np.append(0, np.cumsum(stays))[at].astype(np.int32)
                items = pa.StructArray.from_arrays([pa.array(x) for x in (start, length, period)], ["start", "length", "period"])
                yield pa.record_batch([
                    batch.column(0).slice(a, b - a), pa.array(np.diff(row_at), pa.int64()),
                    pa.ListArray.from_arrays(np.searchsorted(row, np.arange(b - a + 1)).astype(np.int32), items),
                    pa.StringArray.from_buffers(b - a, pa.py_buffer(text_at), pa.py_buffer(part[stays]))], ["doc_id", "n_words", "runs", "collapsed"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(read, f"doc_id long, n_words long, runs {RUNS}, collapsed string")


def run_digests(found: DataFrame) -> DataFrame:
    """One row of plain columns for each row of ``find_runs``.

    The run with the greatest length in periods is named (of equal ones the first, then that of the
    smallest period; nulls without runs), with its exponent in thousandths, rounded down.
    runs_sha256 is of a line ``start,length,period`` for every run, collapsed_sha256 of the collapsed text.
    """
    none = F.lit(None).cast("struct<start:long,length:long,period:long>")
    longer = lambda best, run: F.when(best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best)
    lines = F.transform("runs", lambda run: F.concat_ws(",", run["start"], run["length"], run["period"]))
    best = found.withColumn("best", F.aggregate("runs", none, longer))
    return best.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("best.start").alias("start"), F.col("best.length").alias("length"),
        F.col("best.period").alias("period"), F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
        F.sha2(F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise("")), 256).alias("runs_sha256"),
        F.sha2(F.encode("collapsed", "UTF-8"), 256).alias("collapsed_sha256"))
