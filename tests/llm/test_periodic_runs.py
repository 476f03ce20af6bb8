"""Periodic runs of words against a plain loop, on made-up texts."""

import random
import re

import numpy as np

from starmold.llm.periodic_runs import find_runs, run_digests, runs_of


def _plain(words, repeats=4, least=6):
    runs = {}
    for q in range(1, len(words) // repeats + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(least, repeats * q):
                runs.setdefault((i, j + q - i), q)  # a multiple of the smallest period comes later
            i = j + 1
    return sorted(((s, length, q) for (s, length), q in runs.items()), key=lambda r: (r[0], r[2]))


def _sequences():
    rng = random.Random(2)
    out = [[], [1] * 5, [1] * 6, [1] * 4000, [1, 2, 3] * 300 + [4] + [1, 2, 3] * 200]
    for _ in range(800):
        words = [rng.randint(0, rng.randint(1, 3)) for _ in range(rng.randint(0, 60))]
        if words and rng.random() < 0.5:
            a, p = rng.randrange(len(words)), rng.randint(1, 8)
            words = words[:a] + [words[a + (i - a) % min(p, len(words) - a)] for i in range(a, len(words))] + [rng.randint(0, 3)] * rng.randint(0, 3)
        out.append(words)
    return out


def test_runs_match_a_plain_loop():
    texts = _sequences()
    for repeats, least in ((4, 6), (2, 2), (3, 9)):
        found = runs_of(np.array([w for t in texts for w in t], np.uint64), np.cumsum([0, *map(len, texts)]), repeats, least)
        got = [found[found[:, 0] == n, 1:].tolist() for n in range(len(texts))]
        for text, own in zip(texts, got, strict=True):
            if len(text) < 2000:
                assert own == [list(r) for r in _plain(text, repeats, least)], (text, repeats)
        assert got[3] == [[0, 4000, 1]]


def test_collapsed_texts_and_digests(spark):
    texts = {1: "a  b\na b a b\ta b a b c", 2: None, 3: "", 4: " \n ", 5: "no repeats here", 6: "é " * 9 + "A a", 7: "x"}
    docs = spark.createDataFrame([*((i, t, 1) for i, t in texts.items()), (None, "z z z z z z z", 2), (7, "x", 3)], "doc_id long, text string, runs int")
    found = find_runs(docs)
    rows = found.collect()
    assert len(rows) == 9 and [r.collapsed for r in rows if r.doc_id is None] == ["z"]
    by_id = {r.doc_id: r for r in rows}
    assert by_id[1].collapsed == "a b c" and [tuple(r) for r in by_id[1].runs] == [(0, 10, 2)]
    assert by_id[6].collapsed == "é A a"
    assert {i: (by_id[i].n_words, by_id[i].collapsed) for i in (2, 3, 4, 5)} == {2: (0, ""), 3: (0, ""), 4: (0, ""), 5: (3, "no repeats here")}
    digests = {r.doc_id: r for r in run_digests(found).collect()}
    assert (digests[1].start, digests[1].length, digests[1].period, digests[1].exponent_milli) == (0, 10, 2, 5000)
    assert (digests[2].n_runs, digests[2].start, digests[2].runs_sha256) == (0, None, digests[5].runs_sha256)
    assert find_runs(docs.limit(0)).count() == 0


def test_random_words_against_regular_expressions(spark):
    rng = random.Random(9)
    texts = ["".join(rng.choice("ab") + rng.choice([" ", "\n", "\t ", "  "]) for _ in range(rng.randint(0, 80))) for _ in range(200)]
    rows = {r.doc_id: r for r in find_runs(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = _plain(words)
        dropped = {k for s, length, q in runs for k in range(s + q, s + length)}
        assert [tuple(r) for r in rows[i].runs] == runs
        assert rows[i].collapsed == " ".join(w for k, w in enumerate(words) if k not in dropped)
