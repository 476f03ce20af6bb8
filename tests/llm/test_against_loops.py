"""Vectorised models, packing, placement and benchmark search against plain loops."""

import math
import random
import struct
from collections import Counter, defaultdict

import numpy as np
import xxhash

from starmold.llm import decontamination, packing, quality, sharding, toxicity


def test_trees_score_like_a_walk_from_the_root():
    rng = np.random.default_rng(3)
    x = rng.normal(size=(400, 5)).round(1)  # values that equal a split occur
    y = ((x[:, 0] > 0.2) ^ (x[:, 3] > 0.5)).astype(float)
    model = quality.fit_trees(x, y, trees=12, depth=3)

    def walk(row: np.ndarray) -> float:
        total = model.start
        for feature, above, leaf in zip(model.feature, model.above, model.leaf, strict=True):
            node = 0
            while node < len(feature):
                node = 2 * node + (2 if row[feature[node]] > above[node] else 1)
            total += leaf[node - len(feature)]
        return 1 / (1 + math.exp(-total))

    assert np.allclose(model.score(x), [walk(row) for row in x])
    assert np.mean((model.score(x) >= 0.5) == y) > 0.9


def test_filters_respond_like_a_loop_over_places():
    rng = np.random.default_rng(4)
    sizes, pad = [0, 1, 2, 9, 30], max(toxicity.WIDTHS)
    texts = [np.concatenate([rng.integers(1, 500, (n, 3)), np.zeros((pad, 3), int)]) for n in sizes]
    filters = [rng.normal(size=(w, toxicity.DIMENSIONS, toxicity.FILTERS)) for w in toxicity.WIDTHS]
    embedding = rng.normal(size=(500, toxicity.DIMENSIONS))
    embedding[0] = 0
    model = toxicity.ToxicityModel(embedding, filters, np.zeros(0), np.zeros(0))
    got, _ = model.pooled(np.concatenate(texts), np.concatenate([[0], np.cumsum([len(t) for t in texts])]))
    for text, row in zip(texts, got, strict=True):
        words = [sum(embedding[k] for k in word) for word in text]
        expected = [max(sum(float(words[place + k] @ own[k, :, f]) for k in range(len(own))) for place in range(len(text) - len(own) + 1))
                    for own in filters for f in range(toxicity.FILTERS)]
        assert np.allclose(row, expected)


def _fills_one_by_one(lengths: list[int], capacity: int) -> list[int]:
    """Tokens in each sequence when pieces are placed singly by the same rule."""
    large, fills = sorted((x for x in lengths if 3 * x > capacity), reverse=True), []
    while large:
        first = large.pop(0)
        partner = next((k for k, x in enumerate(large) if first + x <= capacity), None)
        fills.append(first + (0 if partner is None else large.pop(partner)))
    for x in sorted((x for x in lengths if 3 * x <= capacity), reverse=True):
        fits = [k for k, fill in enumerate(fills) if fill + x <= capacity]
        if fits:
            fills[max(fits, key=lambda k: fills[k])] += x
        else:
            fills.append(x)
    return sorted(fills)


def test_plan_fills_sequences_as_pieces_placed_one_by_one():
    rng = random.Random(5)
    for most in (20, 40, 100, 100, 100):
        lengths = [rng.randint(1, most) for _ in range(rng.randint(1, 400))]
        counts, places = Counter(lengths), defaultdict(list)
        for length, _, count, sequence, each, offset in packing.plan(dict(counts), 100):
            for n in range(count):
                places[sequence + n // each].append((offset + n % each * length, length))
        fills = []
        for own in places.values():
            at = 0
            for offset, length in sorted(own):
                assert offset == at
                at += length
            fills.append(at)
        assert Counter(length for own in places.values() for _, length in own) == counts
        assert sorted(fills) == _fills_one_by_one(lengths, 100)


def test_slots_are_claimed_in_turn(spark):
    shards, slots = {"a": 1, "b": 2, "c": 1}, 101
    owner = sharding.lookup_table(shards, slots).tolist()
    assert [owner.count(k) for k in range(3)] == [26, 50, 25]
    keys = [0, 1, -5, 2 ** 40, None]
    placed = sharding.place(spark, spark.createDataFrame([(k,) for k in keys], "doc_id long"), shards, ["doc_id"], slots).collect()
    for r in placed:
        hashed = 42 if r.doc_id is None else xxhash.xxh64_intdigest(struct.pack("<q", r.doc_id), seed=42)
        signed = hashed - 2 ** 64 * (hashed >= 2 ** 63)
        assert r.slot == signed % slots and r.shard == list(shards)[owner[r.slot]]
    assert len(placed) == len(keys)


def _found_by_loops(docs: dict[int, list[str]], items: dict[int, tuple[list[str], list[str]]], least: float) -> set[tuple[int, int]]:
    """Scores every window of every document for every item, without an index."""
    texts = {i: q + a for i, (q, a) in items.items()}
    held = Counter(w for words in texts.values() for w in set(words))
    mean, longest = np.mean([len(w) for w in texts.values()]), max(map(len, texts.values()))
    weights = {}
    for i, words in texts.items():
        own = {w: math.log1p((len(texts) - held[w] + 0.5) / (held[w] + 0.5)) * n * 2.2 / (n + 1.2 * (0.25 + 0.75 * len(words) / mean))
               for w, n in Counter(words).items()}
        weights[i] = {w: value / sum(own.values()) for w, value in own.items()}
    runs = lambda words: {tuple(words[k:k + 5]) for k in range(len(words) - 4)}
    found = set()
    for d, words in docs.items():
        windows = [set(words[max(k, 0):k + 2 * longest]) for k in range(-longest, len(words), longest)]
        for i, own in weights.items():
            best = max(sum(value for w, value in own.items() if w in window) for window in windows)
            if best >= least and all(len(runs(part) & runs(words)) >= 0.5 * len(runs(part)) for part in items[i]):
                found.add((d, i))
    return found


def test_benchmark_search_finds_what_loops_find(spark):
    rng = random.Random(9)
    vocabulary = ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(400)]
    words = lambda n: [vocabulary[min(int(rng.expovariate(0.01)), 399)] for _ in range(n)]  # some words are frequent
    items = {i: (words(rng.randint(6, 25)), words(rng.randint(5, 12))) for i in range(40)}
    docs = {}
    for d in range(160):
        copy = sum(items[d % 40], [])
        for k in rng.sample(range(len(copy)), d // 40 * len(copy) // 12):  # up to a quarter of the words change
            copy[k] = rng.choice(vocabulary)
        docs[d] = words(rng.randint(0, 80)) + copy + words(rng.randint(0, 80))
    benchmark = spark.createDataFrame([(i, f"{' '.join(q)}. {' '.join(a)}.") for i, (q, a) in items.items()], "item_id long, text string")
    rows = spark.createDataFrame([(d, " ".join(w)) for d, w in docs.items()], "doc_id long, text string")
    got = {(r.doc_id, r.item_id) for r in decontamination.find_benchmark_items(spark, rows, benchmark).collect()}
    assert got == _found_by_loops(docs, items, 0.5) and 50 < len(got) < 150
