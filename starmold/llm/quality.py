"""Quality scores of documents by gradient-boosted trees over simple text statistics.

The statistics of a text (lengths, shares of kinds of characters, repetition of words and
lines) are computed on the executors over the whole text. The driver fits the trees on those
of a bounded number of labelled documents: features are cut into quantile bins, and each
split is chosen from histograms of gradients. Every tree is complete, so the model is three
flat arrays, and a batch of documents walks down a tree with a few numpy operations.

Null and empty texts get a score like any other, and every row is scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmold.llm.hashing import line_bounds, piece_hashes, row_chunks, text_bytes, word_bounds
from starmold.llm.learning import learning_rows

_KINDS = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": b"0123456789", "stop": b".?!", "comma": b",;:", "mark": b"#$%&*@^~+=<>_\\/",
    "bar": b"|", "bracket": b"()[]{}", "quote": b"\"'`", "shout": b"!",
}
FEATURES = ["bytes", "words", "lines", "word_length", "longest_word", "line_words", "distinct_words", "repeated_next", "distinct_lines",
            "stopped_lines", "other_script", *_KINDS]
_KIND = np.zeros((len(_KINDS), 256), bool)
for _row, _characters in enumerate(_KINDS.values()):
    _KIND[_row, list(_characters)] = True


def _distinct(hashes: np.ndarray, at: np.ndarray) -> np.ndarray:
    return np.array([len(np.unique(hashes[i:j])) for i, j in zip(at[:-1], at[1:], strict=True)], float)


def text_statistics(column: pa.Array) -> np.ndarray:
    """One row of FEATURES for each text."""
    data, offsets = text_bytes(column)
    out = [np.zeros((0, len(FEATURES)))]
    for a, b in row_chunks(offsets):
        part, at = data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]
        size = np.diff(at).astype(float)

        def per_row(marks: np.ndarray, at: np.ndarray = at) -> np.ndarray:
            return np.diff(np.concatenate([[0], np.cumsum(marks)])[at]).astype(float)

        starts, ends, word_at = word_bounds(part, at)
        hashes, words = piece_hashes(part, starts, ends), np.diff(word_at).astype(float)
        again = np.zeros(len(hashes), bool)
        again[1:] = hashes[1:] == hashes[:-1]
        again[word_at[:-1][word_at[:-1] < len(hashes)]] = False
        line_start, line_end, line_at = line_bounds(part, at)
        lines = np.diff(line_at).astype(float)
        stopped = np.zeros(len(line_end), bool)
        full = line_end > line_start
        stopped[full] = _KIND[2][part[line_end[full] - 1]]
        some, letters = np.maximum(words, 1), np.maximum(size, 1)
        longest = np.zeros(b - a)
        np.maximum.at(longest, np.repeat(np.arange(b - a), np.diff(word_at)), ends - starts)
        out.append(np.column_stack([
            np.log1p(size), np.log1p(words), np.log1p(lines), per_row(~np.isin(part, [9, 10, 11, 12, 13, 32])) / some, np.log1p(longest),
            words / lines, _distinct(hashes, word_at) / some, per_row(again, word_at) / some,
            _distinct(piece_hashes(part, line_start, line_end), line_at) / lines, per_row(stopped, line_at) / lines,
            per_row(part >= 128) / letters, *(per_row(_KIND[k][part]) / letters for k in range(len(_KINDS)))]))
    return np.concatenate(out)


@dataclass
class Trees:
    """Complete trees as flat arrays: node k of a tree has the children 2k + 1 and 2k + 2."""

    feature: np.ndarray  # trees x inner nodes
    above: np.ndarray  # trees x inner nodes: larger values go right
    leaf: np.ndarray  # trees x leaves
    start: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of features."""
        total, rows, inner = np.full(len(x), self.start), np.arange(len(x)), self.feature.shape[1]
        for feature, above, leaf in zip(self.feature, self.above, self.leaf, strict=True):
            node = np.zeros(len(x), np.int64)
            for _ in range(int(inner + 1).bit_length() - 1):
                node = 2 * node + 1 + (x[rows, feature[node]] > above[node])
            total += leaf[node - inner]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = 120, depth: int = 4, bins: int = 48, rate: float = 0.1,
              least: float = 2.0, shrink: float = 2.0) -> Trees:
    """Boost ``trees`` trees on the logistic loss. A split needs a Hessian sum of ``least`` on both sides."""
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in x.T]
    binned = np.column_stack([np.searchsorted(e, column, "left") for e, column in zip(edges, x.T, strict=True)])
    inner, n = 2 ** depth - 1, len(x)
    share = np.clip(y.mean(), 0.01, 0.99)
    model = Trees(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)), float(np.log(share / (1 - share))))
    total = np.full(n, model.start)
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        gradient, hessian, node = p - y, p * (1 - p), np.zeros(n, np.int64)
        for level in range(depth):
            first, nodes = 2 ** level - 1, 2 ** level
            best, split = np.full(nodes, 1e-6), np.full((nodes, 2), -1)
            for f in range(x.shape[1]):
                slot = (node - first) * bins + binned[:, f]
                g = np.cumsum(np.bincount(slot, gradient, nodes * bins).reshape(nodes, bins), axis=1)
                h = np.cumsum(np.bincount(slot, hessian, nodes * bins).reshape(nodes, bins), axis=1)
                all_g, all_h = g[:, -1:], h[:, -1:]
                gain = g ** 2 / (h + shrink) + (all_g - g) ** 2 / (all_h - h + shrink) - all_g ** 2 / (all_h + shrink)
                gain[(h < least) | (all_h - h < least)] = 0
                gain[:, len(edges[f]):] = 0
                at = gain.argmax(axis=1)
                better = gain[np.arange(nodes), at] > best
                best[better], split[better] = gain[np.arange(nodes), at][better], np.column_stack([np.full(nodes, f), at])[better]
            for k in np.flatnonzero(split[:, 0] >= 0):
                model.feature[t, first + k], model.above[t, first + k] = split[k, 0], edges[split[k, 0]][split[k, 1]]
            node = 2 * node + 1 + (x[np.arange(n), model.feature[t, node]] > model.above[t, node])
        g, h = np.bincount(node - inner, gradient, inner + 1), np.bincount(node - inner, hessian, inner + 1)
        model.leaf[t] = -rate * g / (h + shrink)
        total += model.leaf[t][node - inner]
    return model


def learn_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", most: int = 12_000) -> Trees:
    """Fit trees on up to ``most`` labelled documents; without any, every text scores a half."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch.column(0), pa.array(list(text_statistics(batch.column(1))), pa.list_(pa.float64()))], ["label", "x"])

    rows = learning_rows(docs, labels, label, most).orderBy("doc_id").select("label", "text").mapInArrow(read, "label int, x array<double>").toArrow()
    if not rows.num_rows:
        return Trees(np.zeros((0, 1), np.int64), np.zeros((0, 1)), np.zeros((0, 2)), 0.0)
    return fit_trees(np.array(rows["x"].to_pylist()), rows["label"].to_numpy().astype(float))


def quality_score(model: Trees, text: Column) -> Column:
    """The probability of good quality of a text column, from 0 to 1."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(text_statistics(texts)))

    return score(text)
