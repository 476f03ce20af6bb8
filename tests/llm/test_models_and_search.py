"""Classifiers, packing, placement, vector search, benchmark search and archives on small made-up rows."""

import hashlib
import os
import random
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starmold.llm import decontamination, packing, quality, sharding, toxicity, vector_search, warc
from starmold.llm.queries import byte_bpe


def _labelled(spark, mark):
    """Made-up documents of random words; those labelled 1 are changed by ``mark``."""
    rng = random.Random(5)
    rows = []
    for i in range(900):
        words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(rng.randint(5, 60))]
        label = int(i % 4 == 0)
        rows.append((i, " ".join(mark(words, rng) if label else words), "en", label))
    docs = spark.createDataFrame([(i, t, lang) for i, t, lang, _ in rows] + [(9000, None, None), (9001, "", "xx")], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, label) for i, *_, label in rows] + [(None, 1), (8888, None)], "doc_id long, label int")
    return docs, labels, {i: label for i, *_, label in rows}


def _held_out_accuracy(scores, truth):
    rows = [r for r in scores if r.held_out and r.doc_id in truth]
    assert len(rows) > 100 and len(scores) == len(truth) + 2 and all(0 <= r.score <= 1 for r in scores)
    return np.mean([(r.score >= 0.5) == truth[r.doc_id] for r in rows])


def test_toxicity_learns_inflected_words(spark):
    docs, labels, truth = _labelled(spark, lambda words, rng: [*words, "grobian" + rng.choice(["", "s", "en", "ish"])])
    scores = toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, labels, "label"))
    held = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0).alias("held_out")
    assert _held_out_accuracy(scores.select("doc_id", "score", held).collect(), truth) > 0.95


def test_toxicity_learns_from_every_labelled_document(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "TASK_ROWS", 200)  # so that several tasks train
    docs, labels, _ = _labelled(spark, lambda words, rng: [*words, "grobian"])
    stored, tasks = toxicity._prepare(docs, labels, "label")
    learnt_from = sum(zlib.crc32(str(i).encode()) % 5 != 0 for i in range(900))
    assert stored.count() == learnt_from and tasks == 1 + learnt_from // 200
    own = toxicity.learn_toxicity(docs, labels, "label")
    rows = toxicity.score_toxicity(docs, own).join(labels, "doc_id").where("label is not null").collect()
    assert len(rows) == 900 and np.mean([(r.score >= 0.5) == r.label for r in rows]) > 0.95


def test_toxicity_learns_from_all_but_copies():
    rng = np.random.default_rng(2)
    own = [np.append(rng.choice(np.arange(50, 5000), 60, replace=False), [1, 2, 0]) for _ in range(80)]  # all share two common words
    near = np.append(own[0][1:], 7000)
    texts = [np.repeat(x[:, None], 3, axis=1).astype(np.int32) for x in [*own, own[3], near, near]]
    y = np.array([k % 2 for k in range(80)] + [1, 0, 1], float)
    assert toxicity._copies(texts, y, np.arange(len(y))).tolist() == [80, 81]


def test_quality_learns_statistics(spark):
    docs, labels, truth = _labelled(spark, lambda words, rng: [w.upper() + "!!" for w in words])
    held = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0).alias("held_out")
    model = quality.learn_quality(docs, labels, "label")
    assert _held_out_accuracy(docs.select("doc_id", quality.quality_score(model, F.col("text")).alias("score"), held).collect(), truth) > 0.97


def test_packing(spark, monkeypatch):
    monkeypatch.setattr(packing, "CHUNK_ROWS", 3)
    rng = random.Random(2)
    texts = [" ".join(rng.choice(["It's", "été", "  two", "\n\n", "x1y2", "...", "日本語", "<|endoftext|>", " "]) for _ in range(rng.choice([0, 3, 40, 90]))) for _ in range(300)]
    docs = spark.createDataFrame([*enumerate(texts), (None, None), (0, texts[0])], "doc_id long, text string")
    rows = packing.pack_documents(spark, docs, byte_bpe(), capacity=128).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for i in range(1, 300):
        ids = [t for r in sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece) for t in r.ids]
        assert ids == [*tokenizer.encode(texts[i], add_special_tokens=False).ids, 2]
    filled = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled[r.sequence_id] and len(r.ids) == r.length
        filled[r.sequence_id] += r.length
    total = sum(filled.values())
    assert max(filled.values()) <= 128 and len(filled) <= 1.1 * total / 128 + 1


def test_placement_is_even_and_stable(spark):
    shards = {f"s{k}": 1 for k in range(10)}
    before, after = sharding.lookup_table(shards), sharding.lookup_table({k: v for k, v in shards.items() if k != "s3"})
    assert np.ptp(np.bincount(before)) <= 1
    names = [k for k in shards if k != "s3"]
    stayed = np.mean([names[b] == f"s{a}" for a, b in zip(before, after, strict=True) if a != 3])
    assert stayed > 0.8
    rows = spark.createDataFrame([(1, "a"), (1, "b"), (None, "c")], "doc_id long, slot string")
    placed = sharding.place(spark, rows, shards, ["doc_id"]).collect()
    assert len(placed) == 3 and len({r.shard for r in placed if r.doc_id == 1}) == 1


def test_vector_search(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(700, 16))
    x[100:300] = x[100]  # a large group of copies
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(1000, None), (1050, [0.0] * 16), (1100, [float("nan")] * 16), (1150, [1.0, 2.0]), (None, [1.0] * 16)]
    found = vector_search.nearest_vectors(spark, spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0).collect()
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 700, 50):
        cosine = np.round(unit @ unit[q], 10)
        cosine[q] = -2
        best = np.lexsort((np.arange(700), -cosine))[:5].tolist()
        own = [r.vec_id for r in sorted((r for r in found if r.query_id == q), key=lambda r: r.rank)]
        hits += len(set(best) & set(own))
        if 100 <= q < 300:
            assert own == best
    assert len(found) == 70 and hits >= 63


def test_benchmark_search(spark):
    rng = random.Random(4)
    text = lambda n: " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(1, 5))) for _ in range(n))
    items = [(i, f"{text(20)}. {text(8)}.") for i in range(30)]
    docs = [(i, text(200)) for i in range(40)] + [(100 + i, f"{text(150)} {t.upper()} {text(70)}") for i, t in items] + [(200, items[0][1].split(". ")[0]), (201, None)]
    benchmark = spark.createDataFrame([*items, (None, "x"), (77, None), (78, "")], "item_id long, text string")
    for at_once in (1000, 7):
        found = decontamination.find_benchmark_items(spark, spark.createDataFrame(docs, "doc_id long, text string"), benchmark, items_at_once=at_once)
        assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(100 + i, i) for i in range(30)]


def test_benchmark_items_with_short_parts(spark):
    rng = random.Random(6)
    text = lambda n: " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(3, 6))) for _ in range(n))
    items = [(0, f"{text(2)}. {text(12)}."), (1, text(4)), (2, f"{text(1)}? {text(5)}"), (3, f"{text(20)}. {text(8)}.")]
    docs = [(i, f"{text(60)} {t} {text(40)}") for i, t in items] + [(10, items[1][1]), (11, " ".join(items[1][1].split()[::-1])), (12, text(90))]
    found = decontamination.find_benchmark_items(spark, spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id, r.question_overlap, r.answer_overlap) for r in found.collect()) == [(i, i, 1, 1) for i in range(4)] + [(10, 1, 1, 1)]


def test_archives_round_trip(spark, tmp_path):
    pages = [(5, "http://B.example/x?b=2&a=1#f", "WARC/1.1\r\n\r\n" * 20), (3, "https://www.a.example/", "WARC/1.1\r\n\r\n" * 20), (9, None, None), (7, "http://a.example", "short"), (8, "http://a.example", "short")]
    rows = warc.archive_pages(spark, spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "w"), F.current_timestamp()).collect()
    found = {r.page_id: r for r in rows}
    for i, _, html in pages:
        assert (found[i].payload_bytes, found[i].payload_digest) == (len(html or ""), hashlib.sha256((html or "").encode()).hexdigest())
    assert {i: r.refers_to for i, r in found.items() if r.record_type == "revisit"} == {5: 3}
    assert [r.url_key for r in rows] == sorted(r.url_key for r in rows)


def test_archives_of_few_empty_and_long_pages(spark, tmp_path):
    schema = "page_id long, url string, html string"
    long_pages = [(i, f"http://a.example/{i}", f"{i}\r\n\r\n\r\n" * 700_000) for i in range(3)]  # several MB each
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # so that empty partitions stay, and empty files with them
    try:
        for k, pages in enumerate(([], [(1, "x", "y" * 200)], [(i, "x", "y" * 200) for i in range(3)], long_pages)):
            rows = warc.archive_pages(spark, spark.createDataFrame(pages, schema).repartition(5), str(tmp_path / str(k)), F.current_timestamp()).collect()
            assert {(r.page_id, r.payload_digest) for r in rows} == {(i, hashlib.sha256(html.encode()).hexdigest()) for i, _, html in pages}
        payloads = {r.page_id: bytes(r.payload).decode() for r in warc.read_archives(spark, str(tmp_path / "3"), with_payload=True).collect()}
        assert payloads == {i: html for i, _, html in long_pages}
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")


def test_loser_tree_merges_any_number_of_runs():
    rng = random.Random(1)
    for k in (0, 1, 2, 3, 7):
        runs = [sorted([(i, "", str(rng.randint(0, 9)), "", "", None, 0, "", str(run), i) for i in range(rng.randint(0, 9))], key=warc._order) for run in range(k)]
        assert list(warc.merge_runs(runs)) == sorted((x for run in runs for x in run), key=warc._order)
