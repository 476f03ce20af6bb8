"""Toxicity scores of documents by a small convolutional network over hashed words.

A word is the sum of the embeddings that its hash and those of its first bytes pick from a
table, so inflected forms of a word are alike. Filters one, two and three words wide slide
over the text, the largest response of each over the whole text is kept, and a logistic
layer weighs these. So a single insult in a long text counts in full.

The network learns from every labelled document. The documents are spread over tasks; in each
epoch every task trains a copy of the network on its own documents, and the copies are averaged.
One embedding dimension starts as how much oftener a word occurs in toxic documents than chance
allows, which few labels suffice for. A part of the labelled documents is left out of training;
on it, scores are shifted so that 0.5 parts the labels best, and a threshold is set for each
language with enough documents.

Null and empty texts get a score like any other. Every row is scored. Languages without a
threshold of their own, null too, take the common one. The language is no input of the score.
"""

from __future__ import annotations

import copy
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmold.llm.hashing import NOT_ALNUM, mix, piece_hashes, row_chunks, text_bytes, word_bounds
from starmold.llm.learning import learning_rows
from starmold.session import scratch_path

#: Rows of the embedding table, dimensions of a word, filters of each width.
BUCKETS, DIMENSIONS, FILTERS, WIDTHS = 1 << 17, 6, 6, (1, 2, 3)

#: Bytes of a word that have embeddings of their own.
STEMS = (4, 6)

#: Minima in the signature of a text, and the share of them that copies have in common.
MINIMA, ALIKE = 64, 0.8

#: Documents of one language needed to set it a threshold.
ENOUGH = 100

#: Labelled documents that one task trains on, until there are so many tasks; documents compared for copies at a time.
TASK_ROWS, TASKS, ALIKE_ROWS = 8_000, 64, 8_000

#: Parts in which the results of tasks are added up, and steps to a unit in which logits are counted.
PARTS, STEPS = 8, 200


def _buckets(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per chunk of texts: the embedding rows of each word, and where each text begins.

    Each text ends in padding (row 0) as long as the widest filter.
    """
    pad = max(WIDTHS)
    data, offsets = text_bytes(column)
    for a, b in row_chunks(offsets):
        part = data[offsets[a]:offsets[b]]
        starts, ends, at = word_bounds(part, offsets[a:b + 1] - offsets[a], NOT_ALNUM)
        hashes = np.column_stack([piece_hashes(part, starts, e) for e in (ends, *(np.minimum(ends, starts + n) for n in STEMS))])
        new = at + pad * np.arange(len(at))
        out = np.zeros((new[-1], 1 + len(STEMS)), np.int32)
        own = np.repeat(np.arange(len(at) - 1), np.diff(at))
        out[np.arange(len(starts)) + pad * own] = 1 + (hashes % np.uint64(BUCKETS - 1)).astype(np.int32)
        yield out, new


@dataclass
class ToxicityModel:
    """Embeddings, filters (width x dimensions x filters, by width), output weights and thresholds."""

    embedding: np.ndarray
    filters: list[np.ndarray]
    bias: np.ndarray
    weights: np.ndarray
    shift: float = 0.0
    thresholds: dict[str, float] = field(default_factory=dict)

    def pooled(self, words: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """The largest response of every filter in every text; and where it is."""
        values, places = [], []
        x = self.embedding[words[:, 0]]
        for k in range(1, words.shape[1]):
            x += self.embedding[words[:, k]]
        for width, filters in zip(WIDTHS, self.filters, strict=True):
            response = x @ filters[0]
            for k in range(1, width):
                response[:-k] += x[k:] @ filters[k]
            place = np.stack([i + response[i:j - width + 1].argmax(axis=0) for i, j in zip(at[:-1], at[1:], strict=True)])
            values.append(response[place, np.arange(FILTERS)])
            places.append(place)
        return np.concatenate(values, axis=1), places

    def logits(self, words: np.ndarray, at: np.ndarray) -> np.ndarray:
        return np.maximum(self.pooled(words, at)[0] + self.bias, 0) @ self.weights[:-1] + self.weights[-1] + self.shift

    def score(self, column: pa.Array) -> np.ndarray:
        out = [np.zeros(0)]
        out += [1 / (1 + np.exp(-np.clip(self.logits(words, at), -30, 30))) for words, at in _buckets(column)]
        return np.concatenate(out).astype(float)


def _best_cut(logits: np.ndarray, toxic: np.ndarray, rows: np.ndarray) -> float:
    """The logit that parts the labels with the best F1, in the middle of the gap around it.

    ``toxic`` of the ``rows`` with each logit are labelled 1.
    """
    order = np.argsort(-logits)
    f1 = 2 * np.cumsum(toxic[order]) / (np.cumsum(rows[order]) + toxic.sum())
    k = int(f1.argmax())
    return float((logits[order[k]] + logits[order[min(k + 1, len(order) - 1)]]) / 2)


def _minima(text: np.ndarray, n: int = MINIMA) -> np.ndarray:
    """The lowest of ``n`` hashes over the words of a text."""
    words = np.unique(text[:, 0]).astype(np.uint64)
    seeds = np.arange(n, dtype=np.uint64) * np.uint64(BUCKETS)
    return (mix(words[words > 0][:, None] + seeds) >> np.uint64(32)).min(axis=0, initial=np.uint64(0xFFFFFFFF)).astype(np.uint32)


def _copies(texts: list[np.ndarray], y: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Those of ``rows`` whose text has nearly the same words as an earlier one with the same label.

    The share of equal minima, each by a hash of its own, estimates how much two sets of words overlap.
    """
    kept = {label: (np.zeros((len(rows), MINIMA), np.uint32), 0) for label in set(y[rows].tolist())}
    copies = []
    for k in rows:
        lowest = _minima(texts[k])
        known, n = kept[float(y[k])]
        if n and (known[:n] == lowest).sum(axis=1).max() >= ALIKE * MINIMA:
            copies.append(k)
        else:
            known[n] = lowest
            kept[float(y[k])] = known, n + 1
    return np.array(copies, np.int64)


@dataclass
class Training:
    """A network with the running moments of the gradients of all but its embeddings."""

    model: ToxicityModel
    means: list[np.ndarray]
    squares: list[np.ndarray]
    step: int = 0

    @classmethod
    def begin(cls, toxic: np.ndarray, seen: np.ndarray, share: float, seed: int = 1) -> Training:
        """``toxic`` of the ``seen`` texts with each embedding row are labelled 1; of all texts, ``share``."""
        rng = np.random.default_rng(seed)
        embedding = rng.normal(0, 0.05, (BUCKETS, DIMENSIONS)).astype(np.float32)
        embedding[:, 0] = (toxic - share * seen) / np.sqrt(share * (1 - share) * seen + 2)
        embedding[0] = 0
        embedding[:, 0] = np.clip(embedding[:, 0] / 3, -1, 3)
        model = ToxicityModel(embedding, [rng.normal(0, 0.2, (w, DIMENSIONS, FILTERS)).astype(np.float32) for w in WIDTHS],
                              np.zeros(FILTERS * len(WIDTHS), np.float32), np.append(np.full(FILTERS * len(WIDTHS), 0.1), -1).astype(np.float32))
        for filters in model.filters:
            filters[:, 0] = np.abs(filters[:, 0]) + 0.3 / len(filters)
        small = [*model.filters, model.bias, model.weights]
        return cls(model, [np.zeros_like(p) for p in small], [np.zeros_like(p) for p in small])

    def small(self) -> list[np.ndarray]:
        """All arrays but the embeddings."""
        return [*self.model.filters, self.model.bias, self.model.weights, *self.means, *self.squares]

    def learn(self, texts: list[np.ndarray], y: np.ndarray, share: float, rng: np.random.Generator, rate: float = 0.02, batch: int = 32) -> None:
        """Take one step for every ``batch`` texts, in random order."""
        model = self.model
        small = [*model.filters, model.bias, model.weights]
        weight = np.where(y == 1, 0.5 / share, 0.5 / (1 - share))
        for rows in np.array_split(rng.permutation(len(y)), max(1, len(y) // batch)) if len(y) else []:
            words, at = np.concatenate([texts[k] for k in rows]), np.concatenate([[0], np.cumsum([len(texts[k]) for k in rows])])
            pooled, places = model.pooled(words, at)
            hidden = np.maximum(pooled + model.bias, 0)
            p = 1 / (1 + np.exp(-np.clip(hidden @ model.weights[:-1] + model.weights[-1], -30, 30)))
            error = ((p - y[rows]) * weight[rows] / len(rows)).astype(np.float32)
            back = error[:, None] * model.weights[:-1] * (hidden > 0)
            gradients = []
            for n, (width, place) in enumerate(zip(WIDTHS, places, strict=True)):
                own, gradient = back[:, n * FILTERS:(n + 1) * FILTERS], np.zeros_like(model.filters[n])
                for k in range(width):
                    word = words[place + k]
                    gradient[k] = np.einsum("bf,bfd->df", own, model.embedding[word].sum(axis=2))
                    np.subtract.at(model.embedding, word, (rate * own[:, :, None] * model.filters[n][k].T)[:, :, None])
                gradients.append(gradient)
            model.embedding[0] = 0
            gradients += [back.sum(axis=0), np.append(error @ hidden, error.sum()) + 1e-4 * model.weights]
            self.step += 1
            for p_, g, m, s in zip(small, gradients, self.means, self.squares, strict=True):
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                p_ -= rate * (m / (1 - 0.9 ** self.step)) / (np.sqrt(s / (1 - 0.99 ** self.step)) + 1e-6)


def _texts(words: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(x.as_buffer(), np.int32).reshape(-1, 1 + len(STEMS)) for x in words]


def _total(rows: DataFrame, work: Callable[[Iterator[pa.RecordBatch]], np.ndarray]) -> np.ndarray:
    """The sum of what ``work`` returns for each partition, added up in parts on the executors."""

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = np.array_split(work(batches).astype(np.float32), PARTS)
        yield pa.record_batch([pa.array(range(PARTS), pa.int32()), pa.array([v.tobytes() for v in values], pa.binary())], ["part", "floats"])

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x.as_py(), np.float32).astype(float) for x in table["floats"])
        return pa.table({"part": table["part"][:1], "floats": pa.array([total.astype(np.float32).tobytes()], pa.binary())})

    schema = "part int, floats binary"
    found = rows.mapInArrow(parts, schema).groupBy("part").applyInArrow(add, schema).toArrow().sort_by("part")
    return np.concatenate([np.frombuffer(x, np.float32) for x in found["floats"].to_pylist()]) if found.num_rows else np.zeros(0)


def _prepare(docs: DataFrame, labels: DataFrame, label: str) -> tuple[DataFrame, int]:
    """(label, lang, words, learn) of every labelled document, stored; and how many tasks are to train on them.

    Every fifth is not for training. Of nearly equal texts with one label, the first alone is. Such texts mostly
    share their lowest hashes, so sorting by these brings them together.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [out[i:j] for out, at in _buckets(batch.column(3)) for i, j in zip(at[:-1], at[1:], strict=True)]
            near = [int.from_bytes(_minima(x, 2).tobytes(), "little", signed=True) for x in texts]
            yield pa.record_batch([*batch.columns[:3], pa.array([x.tobytes() for x in texts], pa.binary()), pa.array(near, pa.int64())],
                                  ["label", "lang", "learn", "words", "near"])

    def drop_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(k, ALIKE_ROWS) for b in batches for k in range(0, b.num_rows, ALIKE_ROWS)):
            learn = batch.column(2).to_numpy(zero_copy_only=False)
            copies = np.zeros(len(learn), bool)  # they would teach the words of one text as if many had them
            copies[_copies(_texts(batch.column(3)), batch.column(0).to_numpy(), np.flatnonzero(learn))] = True
            yield batch.select(["label", "lang", "learn", "words"]).filter(pa.array(~copies))

    spark, path = docs.sparkSession, scratch_path(docs.sparkSession, "toxicity")
    rows = learning_rows(docs, labels, label, None, extra=("lang",))
    read_rows = rows.select("label", F.col("lang").cast("string"), (F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(5)) > 0).alias("learn"), "text", "doc_id")
    schema = "label int, lang string, learn boolean, words binary"
    (read_rows.mapInArrow(read, schema + ", near long").repartition("near").sortWithinPartitions("near")
     .mapInArrow(drop_copies, schema).write.parquet(path))
    stored = spark.read.schema(schema).parquet(path)
    return stored, min(TASKS, 1 + stored.count() // TASK_ROWS)


def _set_thresholds(model: ToxicityModel, rows: DataFrame) -> None:
    """Shift the scores, and set a threshold for each language, by the labelled ``rows``.

    Logits are counted in small steps, so what reaches the driver doesn't grow with the rows.
    """
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            logits = [float(shared.value.logits(x, np.array([0, len(x)]))[0]) for x in _texts(batch.column(2))]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(np.round(np.clip(logits, -30, 30) * STEPS).astype(np.int32))], ["label", "lang", "logit"])

    found = (rows.select("label", "lang", "words").mapInArrow(read, "label int, lang string, logit int").groupBy("lang", "logit")
             .agg(F.sum("label").cast("double").alias("toxic"), F.count("label").cast("double").alias("rows")).toArrow())
    logits, toxic, count = (found[c].to_numpy().astype(float) for c in ("logit", "toxic", "rows"))
    if not toxic.any():
        return
    value, place = np.unique(logits / STEPS, return_inverse=True)
    cut = _best_cut(value, np.bincount(place, toxic), np.bincount(place, count))
    model.shift = -cut
    lang = np.array(found["lang"].to_pylist(), object)
    for name in {x for x in lang if x is not None}:
        own = lang == name
        if count[own].sum() >= ENOUGH and toxic[own].sum() >= 10:
            model.thresholds[name] = float(1 / (1 + np.exp(cut - _best_cut(logits[own] / STEPS, toxic[own], count[own]))))


def learn_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", epochs: int = 12) -> ToxicityModel:
    """Train on all labelled documents of ``docs`` (doc_id, text, lang) outside the held-out fold."""
    stored, tasks = _prepare(docs, labels, label)
    rows = stored.where("learn").select("label", "words").coalesce(tasks)

    def count(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        toxic, seen = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)  # at the end, all texts
        for batch in batches:
            for text, y in zip(_texts(batch.column(1)), batch.column(0).to_pylist(), strict=True):
                words = np.append(np.unique(text), BUCKETS)
                seen[words] += 1
                toxic[words] += y
        return np.concatenate([toxic, seen])

    counts = _total(rows, count)
    toxic, seen = np.split(counts if len(counts) else np.zeros(2 * BUCKETS + 2), 2)
    share = float(np.clip(toxic[-1] / seen[-1], 0.01, 0.99)) if seen[-1] else 0.5
    training = Training.begin(toxic[:-1], seen[:-1], share)
    for epoch in range(epochs if seen[-1] else 0):
        shared = docs.sparkSession.sparkContext.broadcast(training)  # of fixed size

        def train(batches: Iterator[pa.RecordBatch], shared=shared, epoch: int = epoch) -> np.ndarray:
            own, rng, n = copy.deepcopy(shared.value), np.random.default_rng(epoch), 0
            for batch in batches:
                own.learn(_texts(batch.column(1)), batch.column(0).to_numpy().astype(float), share, rng)
                n += batch.num_rows
            moved = own.model.embedding - shared.value.model.embedding
            return np.concatenate([moved.ravel(), moved.any(axis=1), n * np.concatenate([[1, own.step], *(x.ravel() for x in own.small())])])

        total = _total(rows, train)
        moved, movers, rest = np.split(total, [BUCKETS * DIMENSIONS, BUCKETS * (DIMENSIONS + 1)])
        training.model.embedding += moved.reshape(BUCKETS, DIMENSIONS) / np.maximum(movers, 1)[:, None]  # a rare word moves as far as its few tasks say
        training.step, at = round(rest[1] / rest[0]), 2
        for x in training.small():
            x[...] = (rest[at:at + x.size] / rest[0]).reshape(x.shape)
            at += x.size
        shared.unpersist()
    _set_thresholds(training.model, stored.where("not learn"))
    return training.model


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """(doc_id, score, flagged): the probability of toxicity, and whether it passes the language's threshold."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # of fixed size

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            score = own.score(batch.column(2))
            least = np.array([own.thresholds.get(x, 0.5) for x in batch.column(1).to_pylist()])
            yield pa.record_batch([batch.column(0), pa.array(score), pa.array(score >= least)], ["doc_id", "score", "flagged"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text"))
    return rows.mapInArrow(read, "doc_id long, score double, flagged boolean")
