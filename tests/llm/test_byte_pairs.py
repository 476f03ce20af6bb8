"""Byte-pair encoding by prefixes against the tokenizers library, on made-up texts."""

import hashlib
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from starmold.llm import byte_pairs
from starmold.llm.queries import byte_bpe, encoded_documents


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def _texts() -> list[str | None]:
    rng = random.Random(4)
    odd = [None, "", " ", "\n\n \t", "It's 12345  x<|endoftext|> y <|endoftext|><|endoftext|>", "éé日本語 🙂‍🙂", "a" * 3000, " " * 70 + "x", "<|endoftext", "\x00\x1c\x85\xa0 b"]
    letters = ["".join(rng.choice("etaoin shrdlu'.,\n1éß") for _ in range(rng.randint(0, 200))) for _ in range(300)]
    parts = ["".join(rng.choice(["the", "ing", " ", "an", "tion", "re", "e", "s", "er"]) for _ in range(rng.randint(0, 60))) for _ in range(300)]
    return odd + letters + parts


def test_ids_and_text_match_the_tokenizer(spark, tokenizer):
    texts = _texts()
    docs = spark.createDataFrame([*((i, t, 0) for i, t in enumerate(texts)), (None, "no id", 1), (3, "again", 1)], "doc_id long, text string, ids int")
    rows = byte_pairs.encode_documents(docs, byte_bpe(), with_text=True).collect()
    assert len(rows) == len(texts) + 2
    found = {r.doc_id: r for r in rows if r.doc_id not in (None, 3)}
    for i, text in enumerate(texts):
        if i != 3:
            ids = tokenizer.encode(text or "", add_special_tokens=False).ids
            assert (found[i].ids, found[i].n_tokens) == (ids, len(ids)), text
            assert found[i].text == tokenizer.decode(ids, skip_special_tokens=False) == (text or "")
            assert found[i].ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()


def test_decoding_ids_that_are_not_text(spark, tokenizer):
    rows = spark.createDataFrame([(1, [50256, 220, 160]), (2, []), (3, None)], "doc_id long, ids array<int>")
    found = {r.doc_id: r.text for r in byte_pairs.decode_documents(rows, byte_bpe()).collect()}
    assert found == {1: tokenizer.decode([50256, 220, 160], skip_special_tokens=False), 2: "", 3: ""}


def test_documents_table(spark, tokenizer, tmp_path):
    texts = _texts()[:60]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = encoded_documents(spark, str(tmp_path)).collect()
    expected = set()
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        expected.add((i, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest()))
    assert {tuple(r) for r in rows} == expected


def test_no_documents(spark):
    assert byte_pairs.encode_documents(spark.createDataFrame([], "doc_id long, text string"), byte_bpe()).count() == 0
