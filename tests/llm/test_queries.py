"""The queries over whole tables, column by column, on small made-up tables."""

import hashlib
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from starmold.llm import queries


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(7)
    words = lambda n: " ".join("".join(rng.choice("abcdéf") for _ in range(rng.randint(1, 6))) for _ in range(n))
    shared = words(40)
    out = {i: f"{words(rng.randint(1, 60))}\n Common line \n{words(5)}" for i in range(0, 120, 3)}
    out |= {i: words(30) + shared + words(9) for i in range(1, 60, 3)}
    return out | {200: None, 201: "", 202: "common LINE", 203: out[0], 204: words(3000), 205: "a <|endoftext|> b"}


@pytest.fixture(scope="module")
def tables(spark, texts, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(i, t, "en") for i, t in texts.items()], "doc_id long, text string, lang string").write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int("Common" in (t or "")), int("Common" not in (t or ""))) for i, t in texts.items()]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    pages = [(i, f"http://a.example/{i}", t) for i, t in texts.items()]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{folder}/pages.parquet")
    return folder


def _sha(text: str | bytes) -> str:
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def test_documents_without_common_lines(spark, tables, texts):
    expected = set()
    for i, text in texts.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if x.strip().lower() != "common line"]
        expected.add((i, len(lines), len(lines) - len(kept), _sha("\n".join(kept))))
    found = queries.documents_without_common_lines(spark, tables)
    assert found.columns == ["doc_id", "n_lines", "n_dropped", "kept_sha256"] and {tuple(r) for r in found.collect()} == expected


def test_documents_without_repeated_text(spark, tables, texts):
    seen, expected = set(), set()
    for i in sorted(texts):
        whole = (texts[i] or "").encode()
        gone = np.zeros(len(whole) + 2, bool)
        for k in range(len(whole) - 99):
            if whole[k:k + 100] in seen:
                gone[k + 1:k + 101] = True
            seen.add(whole[k:k + 100])
        kept = bytes(b for b, g in zip(whole, gone[1:-1], strict=True) if not g)
        expected.add((i, len(whole), int(gone.sum()), int((gone[1:] & ~gone[:-1]).sum()), _sha(kept)))
    found = queries.documents_without_repeated_text(spark, tables)
    assert found.columns == ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"] and {tuple(r) for r in found.collect()} == expected


def test_packed_documents(spark, tables, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows, places = defaultdict(list), defaultdict(list)
    for r in queries.packed_documents(spark, tables).collect():
        rows[r.doc_id].append(r)
        places[r.sequence_id].append((r.offset, r.length))
    for i, text in texts.items():
        ids, at = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"), 0
        for n, r in enumerate(sorted(rows[i], key=lambda r: r.piece)):
            assert (r.piece, r.start, r.ids_crc32) == (n, at, zlib.crc32(ids[at:at + r.length].tobytes())) and (n == 0 or r.length == 1024)
            at += r.length
        assert at == len(ids)
    for own in places.values():
        ends = [0, *np.cumsum([length for _, length in sorted(own)])]
        assert [offset for offset, _ in sorted(own)] == ends[:-1] and ends[-1] <= 1024
    total = sum(r.length for own in rows.values() for r in own)
    assert len(places) <= 1.02 * total / 1024 + 1


def test_archived_pages(spark, tables, texts):
    first, expected = {}, set()
    for i in sorted(texts):
        html = (texts[i] or "").encode()
        response = first.setdefault(html, i) if len(html) >= 100 else i
        expected.add((i, len(html), _sha(html), "response" if response == i else "revisit", None if response == i else response))
    found = queries.archived_pages(spark, tables).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    assert {tuple(r) for r in found.collect()} == expected


@pytest.mark.parametrize(("name", "threshold"), [("toxicity_scores", 0.5), ("quality_scores", 0.3)])
def test_scores(spark, tables, texts, name, threshold):
    rows = getattr(queries, name)(spark, tables).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    for r in rows:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) and 0 <= r.score <= 1 and r.predicted == int(r.score >= threshold)
