"""Byte-level BPE without merging: the last token of every prefix, found from left to right.

Merging pairs in the order of their ranks gives each text one sequence of tokens. Its prefixes
have this property: the tokens of a prefix are those of some shorter prefix and one token more,
and a token may follow another only if merging would leave the border between the two alone.
For every prefix exactly one of the tokens that end there passes this test against the last token
of the prefix before it. So one pass stores the last token of each prefix, and the tokens of the
whole are read off backwards.

A suffix automaton over the vocabulary names the tokens that end at a position, longest first.
Whether merging leaves a border alone is found by undoing the merges beside it, latest first.
The pass runs over many words at once, one byte further in all of them at each step.

Null and empty texts have no tokens. Every row is encoded, also one without an id or one that
repeats another. Other columns are ignored.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmold.llm.hashing import row_chunks, text_bytes
from starmold.llm.packing import SPLIT, FastTokens, added_tokens, byte_vocabulary

#: Distinct stretches of text whose token ids a Python worker remembers.
REMEMBERED = 2_000_000

#: Stands for "never" among ranks.
NEVER = np.int64(1) << 40


class TokenAutomaton:
    """A suffix automaton over a vocabulary that holds every single byte.

    A state stands for strings that end at the same places of the vocabulary. Reading a text byte
    by byte, the state and the length matched tell the longest string of the vocabulary's
    substrings that ends there.
    """

    def __init__(self, tokens: list[bytes]):
        after: list[dict[int, int]] = [{}]
        shorter, length, ends = [-1], [0], [-1]

        def split(state: int, byte: int, target: int) -> int:
            """Give the strings of ``target`` that are one longer than those of ``state`` a state of their own."""
            copy = len(after)
            after.append(dict(after[target]))
            shorter.append(shorter[target])
            length.append(length[state] + 1)
            ends.append(-1)
            shorter[target] = copy
            while state >= 0 and after[state].get(byte) == target:
                after[state][byte] = copy
                state = shorter[state]
            return copy

        def add(state: int, byte: int) -> int:
            target = after[state].get(byte)
            if target is not None:
                return target if length[target] == length[state] + 1 else split(state, byte, target)
            new = len(after)
            after.append({})
            shorter.append(0)
            length.append(length[state] + 1)
            ends.append(-1)
            while state >= 0 and byte not in after[state]:
                after[state][byte] = new
                state = shorter[state]
            if state >= 0:
                target = after[state][byte]
                shorter[new] = target if length[target] == length[state] + 1 else split(state, byte, target)
            return new

        for n, token in enumerate(tokens):
            state = 0
            for byte in token:
                state = add(state, byte)
            ends[state] = n
        edges = sorted((state << 8 | byte, target) for state, nexts in enumerate(after) for byte, target in nexts.items())
        self.edges, self.targets = (np.array(x, np.int64) for x in zip(*edges, strict=True))
        self.shorter, self.length = np.array(shorter), np.array(length)
        #: The longest token among a state's strings and their suffixes, and among its shorter suffixes only.
        self.longest = np.array(ends)
        self.below = np.full(len(ends), -1)
        for state in np.argsort(self.length, kind="stable")[1:].tolist():
            self.below[state] = self.longest[self.shorter[state]]
            if self.longest[state] < 0:
                self.longest[state] = self.below[state]
        #: For each token, the longest other token that it ends with.
        self.suffix = np.full(len(tokens), -1)
        own = np.flatnonzero(np.array(ends) >= 0)
        self.suffix[np.array(ends)[own]] = self.below[own]

    def read(self, state: np.ndarray, matched: np.ndarray, byte: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """One byte further: the new states and lengths matched."""
        state, matched, out = state.copy(), matched.copy(), np.zeros(len(state), np.int64)
        left = np.arange(len(state))
        while len(left):
            key = state[left] << 8 | byte[left]
            at = np.minimum(np.searchsorted(self.edges, key), len(self.edges) - 1)
            found = self.edges[at] == key
            out[left[found]] = self.targets[at[found]]
            left = left[~found]
            state[left] = self.shorter[state[left]]
            matched[left] = self.length[state[left]]
        return out, matched + 1


class PrefixEncoder:
    """Token ids of texts by the last token of every prefix. Called like ``packing.Encode``."""

    def __init__(self, tokenizer_json: str):
        vocabulary = byte_vocabulary(tokenizer_json)
        self.added = added_tokens(tokenizer_json)
        self.token_bytes: dict[int, bytes] = {n: token for token, n in vocabulary.items()} | {n: x.encode() for x, n in self.added.items()}
        tokens = sorted(vocabulary, key=vocabulary.get)
        self.ids = np.array([vocabulary[t] for t in tokens], np.uint32)
        self.size = np.array(list(map(len, tokens)))
        self.automaton = TokenAutomaton(tokens)
        model = json.loads(tokenizer_json)["model"]
        place = {name: int(np.searchsorted(self.ids, n)) for name, n in model["vocab"].items()}
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        parts = np.array([[place[a], place[b], place[a + b]] for a, b in pairs])
        if len(np.unique(parts[:, 2])) < len(parts):
            raise ValueError("a token comes from two merges")
        #: What each token was merged from, and when; single bytes were there before all merges.
        self.left, self.right, self.rank = np.arange(len(tokens)), np.arange(len(tokens)), np.full(len(tokens), -1)
        self.left[parts[:, 2]], self.right[parts[:, 2]], self.rank[parts[:, 2]] = parts[:, 0], parts[:, 1], np.arange(len(parts))
        key = parts[:, 0] * len(tokens) + parts[:, 1]
        order = np.argsort(key)
        self.pairs, self.pair_rank = key[order], order
        #: Tokens that merging gives for their own bytes. Others never occur.
        self.occurs = np.ones(len(tokens), bool)
        self.occurs[parts[:, 2]] = self._border_stays(parts[:, 0], parts[:, 1], np.arange(len(parts)))
        for a, b, both in parts.tolist():
            self.occurs[both] &= self.occurs[a] and self.occurs[b]
        self.split = regex.compile(SPLIT).findall
        self.part = regex.compile("(" + "|".join(map(regex.escape, self.added)) + ")").split if self.added else lambda text: [text]

    def _border_stays(self, a: np.ndarray, b: np.ndarray, until: np.ndarray | None = None) -> np.ndarray:
        """Whether no merge before ``until`` joins the last piece of token a with the first of token b.

        Time runs backwards. Two pieces that meet at the border stand side by side until one of
        them grows; if the merge of the two comes before that, it happens. Of equal merges, the one
        further left comes first.
        """
        stays = np.ones(len(a), bool)
        left = np.arange(len(a))
        until = np.full(len(a), NEVER) if until is None else until
        while len(left):
            key = a * len(self.size) + b
            at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
            joined = (self.pairs[at] == key) & (self.pair_rank[at] < until)
            stays[left[joined]] = False
            born_a, born_b = self.rank[a], self.rank[b]
            on = ~joined & ((born_a >= 0) | (born_b >= 0))
            later_b = born_b >= born_a
            until = np.where(later_b, born_b + 1, born_a)[on]
            a, b, left = np.where(later_b, a, self.right[a])[on], np.where(later_b, self.left[b], b)[on], left[on]
        return stays

    def words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Places in the vocabulary of the tokens of all ``words`` in turn, and how many each word has."""
        size = np.fromiter(map(len, words), np.int64, len(words))
        order = np.argsort(-size, kind="stable")
        data = np.frombuffer(b"".join(words), np.uint8).astype(np.int64)
        start = (np.cumsum(size) - size)[order]
        longer = np.searchsorted(-size[order], -np.arange(size.max(initial=0)), "left")  # words with more than so many bytes
        last = np.zeros(len(data), np.int64)
        state = matched = np.zeros(len(words), np.int64)
        for done, count in enumerate(longer.tolist()):
            first = start[:count]
            state, matched = self.automaton.read(state[:count], matched[:count], data[first + done])
            token = np.where(matched == self.automaton.length[state], self.automaton.longest[state], self.automaton.below[state])
            open_ = np.arange(count)
            while len(open_):
                tried = token[open_]
                before = done - self.size[tried]
                fits = self.occurs[tried]
                inner = np.flatnonzero(fits & (before >= 0))
                pair = last[first[open_[inner]] + before[inner]] * len(self.size) + tried[inner]
                one, which = np.unique(pair, return_inverse=True)
                fits[inner] = self._border_stays(one // len(self.size), one % len(self.size))[which]
                open_ = open_[~fits]
                token[open_] = self.automaton.suffix[token[open_]]
            last[first + done] = token
        count = np.zeros(len(words), np.int64)
        steps, at, end = [], np.arange(len(words)), start + size[order]
        while len(at := at[end[at] > start[at]]):
            token = last[end[at] - 1]
            steps.append((at, token))
            count[order[at]] += 1
            end[at] -= self.size[token]
        offset, back = np.cumsum(count), np.zeros(len(words), np.int64)
        out = np.zeros(int(count.sum()), np.int64)
        for at, token in steps:
            back[at] += 1
            out[offset[order[at]] - back[at]] = token
        return out, count

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        pieces, number, word_at = [], {}, []  # distinct words; each text's words by number, added tokens as -1 - id
        words_in = np.zeros(len(texts), np.int64)
        for n, text in enumerate(texts):
            for k, part in enumerate(self.part(text)):
                found = [-1 - self.added[part]] if k % 2 else [number.setdefault(w, len(number)) for w in self.split(part)]
                word_at += found
                words_in[n] += len(found)
        pieces = [w.encode() for w in number]
        tokens, count = self.words(pieces)
        ids = np.append(self.ids[tokens], np.zeros(0, np.uint32))
        first = np.cumsum(count) - count
        which = np.array(word_at, np.int64)
        added = which < 0
        if added.any():  # they follow the words' tokens
            first, count = np.append(first, len(ids) + np.arange(added.sum())), np.append(count, np.ones(added.sum(), np.int64))
            ids = np.append(ids, (-1 - which[added]).astype(np.uint32))
            which[added] = len(pieces) + np.arange(added.sum())
        each = count[which]
        begin = np.cumsum(each) - each
        out = ids[np.repeat(first[which] - begin, each) + np.arange(each.sum())]
        total = np.append(0, np.cumsum(each))
        return out, np.diff(total[np.append(0, np.cumsum(words_in))])

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``, added tokens included; what isn't UTF-8 becomes U+FFFD."""
        return b"".join([self.token_bytes[i] for i in ids]).decode(errors="replace")


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> tuple[FastTokens, PrefixEncoder]:
    """One for all tasks of a Python worker."""
    encoder = PrefixEncoder(tokenizer_json)
    return FastTokens(encoder, REMEMBERED), encoder


def _rows(ids: np.ndarray, at: np.ndarray, encoder: PrefixEncoder, with_ids: bool, with_text: bool) -> list[pa.Array]:
    """Columns n_tokens, ids_sha256[, ids][, text] of the rows whose ids lie between the offsets ``at``."""
    ids = ids.astype("<u4")
    bounds = list(zip(at[:-1].tolist(), at[1:].tolist(), strict=True))
    columns = [pa.array(np.diff(at), pa.int64()), pa.array([hashlib.sha256(ids[i:j].tobytes()).hexdigest() for i, j in bounds], pa.string())]
    if with_ids:
        columns.append(pa.ListArray.from_arrays(at.astype(np.int32), ids.astype(np.int32)))
    if with_text:
        columns.append(pa.array([encoder.decode(ids[i:j].tolist()) for i, j in bounds], pa.string()))
    return columns


def _schema(with_ids: bool, with_text: bool) -> str:
    return "doc_id long, n_tokens long, ids_sha256 string" + ", ids array<int>" * with_ids + ", text string" * with_text


def encode_documents(docs: DataFrame, tokenizer_json: str, with_ids: bool = True, with_text: bool = False,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_tokens, ids_sha256[, ids][, text]): the token ids of every document.

    ids_sha256 is of the ids as little-endian unsigned 32-bit numbers. ``with_text`` adds the text
    decoded from the ids again.
    """
    schema = _schema(with_ids, with_text)
    names = [c.split()[0] for c in schema.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, encoder = _encoder(tokenizer_json)
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            for a, b in row_chunks(offsets):
                ids, at = tokens.of(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
                yield pa.record_batch([batch.column(0).slice(a, b - a), *_rows(ids, at, encoder, with_ids, with_text)], names)

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(read, schema)


def decode_documents(encoded: DataFrame, tokenizer_json: str) -> DataFrame:
    """(doc_id, text): the texts of the column ``ids``. Null ids count as none."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, encoder = _encoder(tokenizer_json)
        for batch in batches:
            yield pa.record_batch([batch.column(0), pa.array([encoder.decode(ids.as_py() or []) for ids in batch.column(1)], pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(read, "doc_id long, text string")
