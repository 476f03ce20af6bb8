"""Each stage of the corpus pipeline on small made-up documents, with repeated and missing ids."""

import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _words(rng, n):
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(n))


def _docs(spark, *rows):
    return spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], SCHEMA)


def _kept(df):
    assert df.columns == [c.split()[0] for c in SCHEMA.split(", ")]
    return sorted(((r.doc_id, r.text) for r in df.collect()), key=repr)


def test_one_of_each_group_stays(spark):
    rng = random.Random(1)
    a, b, c = (_words(rng, 60) for _ in range(3))
    docs = _docs(spark, (1, a), (1, a), (1, b), (2, a + " more"), (None, c), (None, c), (4, None), (5, ""))
    kept = _kept(pipeline.one_of_similar(spark, docs, ""))
    texts = [t for _, t in kept]
    assert len(kept) == 5 and texts.count(b) == 1 and texts.count(c) == 1 and sum(str(t).startswith(a) for t in texts) == 1
    assert _kept(pipeline.one_of_similar(spark, _docs(spark, (7, a), (3, a), (5, b)), "")) == sorted([(3, a), (5, b)], key=repr)


def test_only_rows_with_a_benchmark_item_go(spark, tmp_path):
    rng = random.Random(2)
    items = [(i, f"{_words(rng, 15)}. {_words(rng, 6)}.") for i in range(3)]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean = [_words(rng, 80) for _ in range(3)]
    docs = _docs(spark, (1, clean[0]), (1, f"{clean[1]} {items[0][1]} x"), (None, items[2][1]), (None, clean[2]), (2, None))
    assert _kept(pipeline.without_benchmark(spark, docs, str(tmp_path))) == sorted([(1, clean[0]), (None, clean[2]), (2, None)], key=repr)


def test_common_lines_go_from_every_row(spark):
    docs = [(i % 9, f"own {i}\n Shared line\nend {i}") for i in range(14)] + [(None, "SHARED LINE"), (3, None)]
    expected = [(i, t.replace("\n Shared line", "")) for i, t in docs[:14]] + [(None, ""), (3, "")]
    kept = pipeline.without_common_lines(spark, _docs(spark, *docs), "")
    assert _kept(kept) == sorted(expected, key=repr)
    assert all(r.n_chars == len(r.text) for r in kept.collect())


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Documents of which every third shouts; those are labelled as poor."""
    rng, folder = random.Random(3), str(tmp_path_factory.mktemp("tables"))
    docs = [(i, _words(rng, 50).upper() + "!!!" if i % 3 == 0 else _words(rng, 50)) for i in range(600)]
    _docs(spark, *docs).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i % 3 > 0), 0) for i in range(600)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, docs[1][1])], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_poor_documents_go(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    kept = {i for i, _ in _kept(pipeline.good_quality(spark, docs, tables))}
    assert len(kept & set(range(0, 600, 3))) <= 4 and len(kept) >= 396


def test_whole_pipeline(spark, tables):
    rows = pipeline.run(spark, tables).collect()
    kept = {r.doc_id for r in rows}
    assert 1 not in kept and len(kept) >= 390 and all(sum(r.length for r in rows if r.sequence_id == s) <= 1024 for s in {r.sequence_id for r in rows})
