"""Line, byte and similarity operators against brute force on small made-up documents."""

import collections
import random
import re

import pytest

from starmold.llm import line_dedup, repeated_text, similar_documents

SCHEMA = "doc_id long, text string, n_lines string, class string, start int"  # the last three clash with inner names


def _documents() -> list[tuple]:
    """Made-up texts: copies, near copies, shared lines, odd cases and one long text."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 6)))
    text = lambda n: " ".join(word() + ("\n" if rng.random() < 0.08 else "") for _ in range(n))
    out = [text(rng.randint(1, 90)) for _ in range(40)]
    base = out[5] + " " + text(60)
    for _ in range(25):
        words = base.split(" ")
        words[rng.randrange(len(words))] = word()
        out.append(" ".join(words))
    out += [base] * 15 + [None, "", " \n\t", "A b", "a  B", "that " * 300, text(4000), "\n".join(["Shared LINE "] * 2 + [text(9)])]
    out += [f"{text(12)}\n shared line\n{text(8)}" for _ in range(14)]
    return [(i * 7 % 1009, t, "x", "y", i) for i, t in enumerate(out)]


@pytest.fixture(scope="module")
def rows():
    return _documents()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([*rows, (None, "no id", "x", "y", 0)], SCHEMA).repartition(3)


def _lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def test_common_lines(spark, docs, rows):
    key = lambda line: _lower(line.strip(" \t\n\x0b\x0c\r"))
    held = collections.Counter(k for _, t, *_ in rows for k in {key(x) for x in (t or "").split("\n")})
    expected = {i: "\n".join(x for x in (t or "").split("\n") if not (key(x) and held[key(x)] >= 10)) for i, t, *_ in rows}
    assert held["shared line"] == 15
    got = {r.doc_id: r.text for r in line_dedup.remove_common_lines(spark, docs, min_docs=10).collect()}
    assert got == expected


def test_runs_count_across_batches_and_merges(spark, tmp_path):
    rng = random.Random(4)
    runs, held = line_dedup.LineRuns(spark, str(tmp_path), min_docs=5, fanout=2), collections.Counter()
    for k in range(5):
        batch = [(10 * k + n, sorted({1, rng.randint(2, 9), rng.randint(2, 30), 100 + k})) for n in range(3)]
        held.update(key for _, keys in batch for key in keys)
        runs.add(spark.createDataFrame(batch, "doc_id long, keys array<long>"))
        assert sorted(r.key for r in runs.common().collect()) == sorted(key for key, n in held.items() if n >= 5)
    assert [len(level) for level in runs.levels] == [1, 0, 1]
    assert not {1} & {r.key for r in spark.read.parquet(runs.levels[2][0]).collect()}  # common lines leave the runs


def _without_repeats(texts: dict[int, str | None]) -> dict[int, tuple[bytes, int]]:
    """What a plain loop over all strings of 100 bytes leaves of each text, and the number of removed runs."""
    seen, out = set(), {}
    for i in sorted(texts):
        whole = (texts[i] or "").encode()
        gone = bytearray(len(whole))
        for k in range(len(whole) - 99):
            if whole[k:k + 100] in seen:
                gone[k:k + 100] = b"\1" * 100
            seen.add(whole[k:k + 100])
        out[i] = bytes(b for b, g in zip(whole, gone, strict=True) if not g), len(re.findall(b"\1+", bytes(gone)))
    return out


def test_repeated_text(spark, docs, rows):
    got = {r.doc_id: (bytes(r.kept), r.n_spans) for r in repeated_text.remove_repeated_text(spark, docs).collect()}
    assert got == _without_repeats({i: text for i, text, *_ in rows})


def test_a_passage_in_most_documents(spark):
    rng = random.Random(12)
    text = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    shared = text(1000)
    texts = {i: text(60) + shared + text(30) for i in range(299, -1, -1)}
    got = repeated_text.remove_repeated_text(spark, spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4)).collect()
    assert {r.doc_id: (bytes(r.kept), r.n_spans) for r in got} == _without_repeats(texts)


def test_repeated_rows_keep_their_text(spark):
    rng = random.Random(8)
    text = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    shared, passage, own = text(400), text(300), [text(150) for _ in range(3)]
    part = lambda *rows: spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    docs = part((1, shared), (5, passage + own[0])).union(part((1, shared), (2, shared + own[1]), (5, passage + own[2])))
    got = sorted((r.doc_id, bytes(r.kept).decode(), r.n_spans) for r in repeated_text.remove_repeated_text(spark, docs).collect())
    assert got[:3] == [(1, shared, 0), (1, shared, 0), (2, own[1], 1)]
    assert got[3:] in (sorted([(5, passage + own[i], 0), (5, own[j], 1)]) for i, j in ((0, 2), (2, 0)))


def test_similar_documents(spark, docs, rows, monkeypatch):
    monkeypatch.setattr(similar_documents, "TILE", 7)
    monkeypatch.setattr(similar_documents, "PAIRS", 5)
    monkeypatch.setattr(similar_documents, "TASK_POINTS", 20)
    sets = {}
    for i, text, *_ in rows:
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", _lower(text or "")) if w]
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents.similar_documents(spark, docs).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in sets}


def test_count_tree_keeps_every_pair_within_the_bound():
    import numpy as np
    rng = np.random.default_rng(1)
    counts = np.concatenate([rng.poisson(2, (60, 256)), rng.poisson(2, (1, 256)) + (rng.random((40, 256)) < 0.05)])
    sizes = counts.sum(axis=1)
    least = np.minimum(counts[:, None], counts[None]).sum(axis=2)
    expected = {(i, j) for i in range(100) for j in range(i) if 180 * least[i, j] >= 80 * (sizes[i] + sizes[j])}
    got = {tuple(sorted(p, reverse=True)) for p in similar_documents.CountTree(sizes, counts, 80).pairs().tolist()}
    assert got == expected and len(expected) > 700


def test_no_documents(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert line_dedup.remove_common_lines(spark, none).count() == 0
    assert repeated_text.remove_repeated_text(spark, none).count() == 0
    assert similar_documents.similar_documents(spark, none).count() == 0
