"""Groups of documents whose word runs overlap by a given Jaccard similarity.

A text is the set of its distinct five-word runs. Texts with equal sets form one class, which
is handled once however many documents are in it. The join of the classes is exact:

1. Runs are hashed into groups. How full a group is over all documents ranks its runs from rare
   to frequent. Two sets that are similar enough share one of their rarest runs (the rarest fifth,
   for a similarity of 0.8), so each class is posted under those only.
2. In each posting list, every class is compared with the first one. This joins up most of a
   large group of near copies with one comparison for each member.
3. Lists whose classes are still in different components are joined through an R-tree. Its
   points are the classes' counts of runs in 256 groups; the sum of the smaller counts bounds an
   overlap from above, for points as for the corners of tree nodes, so most pairs are never formed.
   Long lists are cut into tiles, and pairs of tiles that are one component already are left out.

Pairs that pass the bound are verified on the sets themselves. Texts reach the tasks that
verify in chunks of pairs with a common first text.

Rows without an id are left out. A text with fewer words is one run; null texts and texts
without words link with nothing. Each row gets the component of its own text, also where an
id repeats. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmold.llm.components import components
from starmold.llm.hashing import mix, shingles, words_of
from starmold.session import scratch_path

#: Coordinates of a class in the R-tree, and children of a tree node.
GROUPS, CHILDREN = 256, 16

#: Groups (as a power of two) and rows of the table that ranks runs by frequency.
RANK_BITS, RANK_ROW = 20, 1 << 14

#: Classes of one posting list that an R-tree takes, and pairs with one text that a task verifies.
TILE, PAIRS = 2_000, 2_000

#: Points of lists with the same lowest class that go to one task.
TASK_POINTS = 10_000

#: Rows up to which a table of ids is broadcast, at about 24 bytes a row.
SMALL = 2_000_000


def _sets(column: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray, int]]:
    """Row, set of runs and class of each text with words."""
    for row, words, at in words_of(column):
        runs, run_at = shingles(words, at, size)
        for k in np.flatnonzero(np.diff(run_at)):
            own = np.unique(runs[run_at[k]:run_at[k + 1]])
            yield row + int(k), own, int(mix(np.array([mix(own).sum(dtype=np.uint64)])).view(np.int64)[0])


def _points(docs: DataFrame, size: int) -> DataFrame:
    """Id, class, set size and group counts of each text; and each task's rows of the ranking table."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(1 << RANK_BITS, np.int32)
        schema = pa.schema([("doc_id", pa.int64()), ("class", pa.int64()), ("n", pa.int64()), ("counts", pa.list_(pa.int32())), ("ranking", pa.binary())])
        for batch in batches:
            classes, sizes = [None] * batch.num_rows, [0] * batch.num_rows
            counts: list[np.ndarray | None] = [None] * batch.num_rows
            for row, own, name in _sets(batch.column(1), size):
                np.add.at(table, (own >> np.uint64(64 - RANK_BITS)).astype(np.int64), 1)
                classes[row], sizes[row] = name, len(own)
                counts[row] = np.bincount((own % np.uint64(GROUPS)).astype(np.int64), minlength=GROUPS).astype(np.int32)
            yield pa.record_batch([batch.column(0), classes, sizes, counts, [None] * batch.num_rows], schema=schema)
        parts = table.reshape(-1, RANK_ROW)
        used = np.flatnonzero(parts.any(axis=1))
        yield pa.record_batch([[None] * len(used), [None] * len(used), used, [None] * len(used), [parts[k].tobytes() for k in used]], schema=schema)

    return docs.mapInArrow(read, "doc_id long, class long, n long, counts array<int>, ranking binary")


def _ranking(points: DataFrame) -> np.ndarray:
    """The sum of all tasks' tables, added up row by row on the executors."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for n, part in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                sums[n] = sums.get(n, 0) + np.frombuffer(part, np.int32).astype(np.int64)
        yield pa.record_batch([pa.array(list(sums), pa.int64()), pa.array([x.tobytes() for x in sums.values()], pa.binary())], ["n", "ranking"])

    rows = points.where("ranking is not null").select("n", "ranking").repartition("n").mapInArrow(add, "n long, ranking binary")
    out = np.zeros((1 << RANK_BITS) // RANK_ROW * RANK_ROW, np.int64).reshape(-1, RANK_ROW)
    for row in rows.collect():  # a table of fixed size
        out[row.n] += np.frombuffer(row.ranking, np.int64)
    return out.ravel()


def _postings(docs: DataFrame, ranking: np.ndarray, size: int, percent: int) -> DataFrame:
    """(key, class) for the rarest runs of each class; a task posts a class once."""
    shared = docs.sparkSession.sparkContext.broadcast(np.minimum(ranking, (1 << 24) - 1).astype(np.uint64) << np.uint64(40))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequency, seen = shared.value, set()
        for batch in batches:
            keys, names = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            for _, own, name in _sets(batch.column(1), size):
                if name not in seen:
                    seen.add(name)
                    order = frequency[(own >> np.uint64(64 - RANK_BITS)).astype(np.int64)] | (own >> np.uint64(24))
                    last = len(own) - -(-percent * len(own) // 100)
                    keys.append(own[order <= np.partition(order, last)[last]])
                    names.append(np.full(len(keys[-1]), name, np.int64))
            yield pa.record_batch([pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.concatenate(names))], ["key", "class"])

    return docs.mapInArrow(read, "key long, class long")


class CountTree:
    """A packed R-tree over points of group counts, each with its set size."""

    def __init__(self, sizes: np.ndarray, counts: np.ndarray, percent: int):
        self.percent, self.order = percent, self._packed(np.arange(len(sizes)), counts)
        # A node is its upper corner and its smallest set size; level 0 holds the points themselves.
        self.levels = [(sizes[self.order], counts[self.order])]
        while len(self.levels[-1][0]) > 1:
            least, most = self.levels[-1]
            first = np.arange(0, len(least), CHILDREN)
            self.levels.append((np.minimum.reduceat(least, first), np.maximum.reduceat(most, first)))

    def _packed(self, rows: np.ndarray, counts: np.ndarray) -> np.ndarray:
        if len(rows) <= CHILDREN:
            return rows
        widest = np.ptp(counts[rows], axis=0).argmax()
        rows = rows[np.argsort(counts[rows, widest], kind="stable")]
        half = -(-len(rows) // 2 // CHILDREN) * CHILDREN
        return np.concatenate([self._packed(rows[:half], counts), self._packed(rows[half:], counts)])

    def pairs(self) -> np.ndarray:
        """All pairs of points (rows of two positions) that may be similar enough."""
        pairs = np.zeros((1, 2), np.int64)
        for level in range(len(self.levels) - 1, -1, -1):
            least, most = self.levels[level]
            if level < len(self.levels) - 1:
                a, b = np.divmod(np.arange(CHILDREN ** 2), CHILDREN)
                pairs = (pairs[:, None] * CHILDREN + np.column_stack([a, b])[None]).reshape(-1, 2)
                pairs = pairs[(pairs[:, 0] <= pairs[:, 1]) & (pairs[:, 1] < len(least))]
            fits = [np.zeros(0, bool)]
            for k in range(0, len(pairs), 50_000):
                i, j = pairs[k:k + 50_000].T
                overlap = np.minimum(most[i], most[j]).sum(axis=1)
                fits.append(overlap * (100 + self.percent) >= self.percent * (least[i] + least[j]))
            pairs = pairs[np.concatenate(fits)]
        return self.order[pairs[pairs[:, 0] < pairs[:, 1]]]


def _may_link(percent: int) -> Column:
    """The bound on the overlap of the points a and b, as a condition."""
    overlap = F.aggregate(F.zip_with("counts_a", "counts_b", lambda x, y: F.least(x, y)), F.lit(0), lambda s, x: s + x)
    return overlap * (100 + percent) >= percent * (F.col("n_a") + F.col("n_b"))


def _small(table: DataFrame) -> DataFrame:
    """A stored table of ids, marked for broadcast if it is small."""
    return F.broadcast(table) if table.count() <= SMALL else table


def _verified(spark: SparkSession, docs: DataFrame, points: DataFrame, pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """Those of the class pairs (a, b) that are similar enough."""
    stored = scratch_path(spark, "pairs")
    pairs.write.parquet(stored)
    pairs = spark.read.schema("a long, b long").parquet(stored)
    chunks = pairs.groupBy("a").agg(F.explode(F.sequence(F.lit(0), F.floor((F.count("*") - 1) / PAIRS))).alias("chunk"))
    salted = pairs.withColumn("chunk", F.floor((F.row_number().over(Window.partitionBy("a").orderBy("b")) - 1) / PAIRS))
    texts = chunks.select("a", "chunk", F.col("a").alias("class")).union(salted.select("a", "chunk", F.col("b").alias("class")))
    wanted = scratch_path(spark, "wanted")
    texts.join(points.select("class", "doc_id"), "class").write.parquet(wanted)
    wanted = spark.read.schema("class long, a long, chunk long, doc_id long").parquet(wanted)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, first = None, np.zeros(0, np.uint64)
        for batch in batches:
            found = []
            a, chunk, names = (batch.column(k).to_pylist() for k in range(3))
            for row, own, name in _sets(batch.column(3), size):
                if name != names[row]:
                    continue  # another text with the same id
                if name == a[row]:
                    current, first = (a[row], chunk[row]), own
                elif current == (a[row], chunk[row]):
                    both = len(np.intersect1d(first, own, assume_unique=True))
                    if both * (100 + percent) >= percent * (len(first) + len(own)):
                        found.append((a[row], name))
            yield pa.record_batch([pa.array(x, pa.int64()) for x in (zip(*found, strict=True) if found else ([], []))], ["a", "b"])

    return (docs.join(_small(wanted), "doc_id").select("a", "chunk", "class", "text").repartition("a", "chunk")
            .sortWithinPartitions("a", "chunk", F.col("class") != F.col("a")).mapInArrow(compare, "a long, b long"))


def _open_lists(shared: DataFrame, component: DataFrame, points: DataFrame) -> DataFrame:
    """Posting lists that hold several components, each set of classes once, cut into pairs of tiles.

    The lists of a lowest class (``lead``) are dealt into as many parts as their size asks for.
    """
    lists = (shared.select("key", "class").distinct().join(component, F.col("class") == F.col("node"), "left")
             .select("key", "class", F.coalesce("component", "class").alias("component")))
    kept = (lists.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("n"), F.min("class").alias("lead"),
                                     F.bit_xor(F.xxhash64("class")).alias("members"))
            .where("low != high").groupBy("members", "n").agg(F.min("key").alias("key"), F.first("lead").alias("lead")))
    stored = scratch_path(shared.sparkSession, "lists")
    kept.write.parquet(stored)
    kept = shared.sparkSession.read.schema("n long, key long, lead long").parquet(stored)
    meetings = F.col("n") * F.ceil(F.col("n") / TILE)  # a tile meets every other one
    kept = kept.join(kept.groupBy("lead").agg(F.ceil(F.sum(meetings) / TASK_POINTS).alias("parts")), "lead").select("key", "lead", "parts")
    number = F.row_number().over(Window.partitionBy("key").orderBy("component", "class"))
    tiled = lists.join(kept, "key").withColumn("tile", F.floor((number - 1) / TILE))
    tiles = tiled.groupBy("key", "tile").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    other = tiles.select("key", F.col("tile").alias("tile_b"), F.col("low").alias("low_b"), F.col("high").alias("high_b"))
    several = F.least("low", "low_b") != F.greatest("high", "high_b")
    blocks = (tiles.join(other, "key").where((F.col("tile") <= F.col("tile_b")) & several)
              .select("key", F.col("tile").alias("i"), F.col("tile_b").alias("j"), F.explode(F.array_distinct(F.array("tile", "tile_b"))).alias("tile")))
    part = F.pmod(F.xxhash64("key", "i", "j"), "parts").alias("part")
    return tiled.join(blocks, ["key", "tile"]).join(points, "class").select("lead", part, "key", "i", "j", "class", "component", "n", "counts")


def _tree_pairs(lists: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of classes in different components that an R-tree for each list can't rule out.

    Near copies meet in many lists, mostly with the same lowest class (``lead``). A task takes
    one part of these lists and keeps each pair once.
    """

    def pairs(names: np.ndarray, part: np.ndarray, sizes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        found = CountTree(sizes, counts, percent).pairs()
        return np.sort(names[found[part[found[:, 0]] != part[found[:, 1]]]], axis=1)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, head, rows = [np.zeros((0, 2), np.int64)], (None,), []
        for batch in chain(batches, [None]):
            heads = [(None,)] if batch is None else list(zip(*(batch.column(k).to_pylist() for k in range(5)), strict=True))
            points = [None] if batch is None else zip(*(batch.column(k).to_numpy(zero_copy_only=False) for k in range(5, 9)), strict=True)
            for new, point in zip(heads, points, strict=True):
                if new != head and rows:
                    found.append(pairs(*(np.array(x) for x in zip(*rows, strict=True))))
                    rows = []
                if new[:2] != head[:2] or len(found) > 500:
                    once = np.unique(np.concatenate(found), axis=0)
                    found = [once]
                    if new[:2] != head[:2] or len(once) > 1_000_000:
                        yield pa.record_batch(list(map(pa.array, once.T)), ["a", "b"])
                        found = [once[:0]]
                head = new
                rows.append(point)

    return lists.repartition("lead", "part").sortWithinPartitions("lead", "part", "key", "i", "j").mapInArrow(join, "a long, b long").distinct()


def similar_documents(spark: SparkSession, docs: DataFrame, percent: int = 80, size: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id): the documents' groups under a similarity of ``percent`` / 100.

    n_shingles is the size of the document's set of ``size``-word runs, component_id the smallest id
    among all documents that links connect with this one, itself included.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).where("doc_id is not null")
    folder = scratch_path(spark, "similar")
    _points(docs, size).write.parquet(f"{folder}/texts")
    texts = spark.read.parquet(f"{folder}/texts")
    members = texts.where("doc_id is not null").select("doc_id", "class", "n")
    (texts.where("class is not null").groupBy("class").agg(F.min("doc_id").alias("doc_id"), F.first("n").alias("n"), F.first("counts").alias("counts"))
     .write.parquet(f"{folder}/points"))
    points = spark.read.parquet(f"{folder}/points")

    by_key = Window.partitionBy("key").orderBy("class")
    (_postings(docs, _ranking(texts), size, percent)
     .withColumn("first", F.first("class").over(by_key)).withColumn("next", F.lead("class").over(by_key))
     .where("first != class or next != class").drop("next").write.parquet(f"{folder}/shared"))
    shared = spark.read.schema("key long, class long, first long").parquet(f"{folder}/shared")

    a, b = (points.select(F.col("class").alias(x), F.col("n").alias(f"n_{x}"), F.col("counts").alias(f"counts_{x}")) for x in "ab")
    stars = shared.where("first != class").select(F.col("first").alias("a"), F.col("class").alias("b")).distinct()
    stars = stars.join(a, "a").join(b, "b").where(_may_link(percent)).select("a", "b")
    _verified(spark, docs, points, stars, size, percent).write.parquet(f"{folder}/links/step=1")
    linked = components(spark.read.schema("a long, b long").parquet(f"{folder}/links/step=1"))

    rest = _tree_pairs(_open_lists(shared, linked, points), percent)
    _verified(spark, docs, points, rest, size, percent).write.parquet(f"{folder}/links/step=2")
    linked = components(spark.read.schema("a long, b long").parquet(f"{folder}/links/step=1", f"{folder}/links/step=2"))

    named = points.select("class", "doc_id").join(linked, F.col("class") == F.col("node"), "left").withColumn("group", F.coalesce("component", "class"))
    lowest = named.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return (members.join(named.join(lowest, "group").select("class", "component_id"), "class", "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")))
