"""Hashes of words and lines, computed over the raw bytes of a whole Arrow column.

A text column is one byte buffer plus row offsets. Cutting it into words or lines and
hashing every piece then takes a few numpy passes over the buffer instead of a Python
loop over words. A piece's hash is a polynomial over its bytes, read off two running
sums, with A-Z counted as a-z. Equal pieces have equal hashes in every process.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes hashed at a time: keeps the temporary arrays small whatever a batch holds.
CHUNK_BYTES = 1 << 20

_ODD = 0x9E3779B97F4A7C15
_ODD_INVERSE = pow(_ODD, -1, 1 << 64)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that near inputs give unrelated outputs."""
    x = values.astype(np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: A value for each byte; upper-case letters share that of the lower-case letter.
_EXACT = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_ODD))
_BYTE = _EXACT.copy()
_BYTE[65:91] = _BYTE[97:123]

#: White space as the five control characters U+0009 to U+000D and the space.
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

#: What parts plain words: every ASCII character but letters and digits.
NOT_ALNUM = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers_up_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    size = max(CHUNK_BYTES, 1 << int(n).bit_length())
    if size not in _powers:
        _powers.clear()
        both = []
        for base in (_ODD, _ODD_INVERSE):
            run = np.full(size, base, np.uint64)
            run[0] = 1
            both.append(np.cumprod(run, dtype=np.uint64))
        _powers[size] = (both[0], both[1])
    return _powers[size]


def buffer_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a binary column without nulls, and the n + 1 offsets of its rows."""
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the n + 1 offsets of its rows; null is empty."""
    return buffer_bytes(pc.fill_null(column, ""))


def row_chunks(offsets: np.ndarray, most: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows of about ``most`` bytes each; a longer row stands alone."""
    row, rows = 0, len(offsets) - 1
    while row < rows:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most, "right")) - 1)
        yield row, end
        row = end


def piece_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, match_case: bool = False) -> np.ndarray:
    """A 64-bit hash of each data[start:end], ASCII case ignored unless ``match_case``."""
    power, inverse = _powers_up_to(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_EXACT if match_case else _BYTE)[data] * power[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def word_bounds(data: np.ndarray, offsets: np.ndarray, gaps: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and for each row (n + 1 values) the words before it.

    ``gaps`` marks the bytes between words.
    """
    inside = ~gaps[data]
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside
    after = np.zeros(len(data) + 1, bool)
    after[:-1] = inside
    starts = np.flatnonzero(after & (~before | first))
    ends = np.flatnonzero(before & (~after | first))
    return starts, ends, np.searchsorted(starts, offsets)


def words_of(column: pa.Array, gaps: np.ndarray = SPACE) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per chunk of rows: its first row, the hashes of its words, and each row's first word."""
    data, offsets = text_bytes(column)
    for a, b in row_chunks(offsets):
        part, at = data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]
        starts, ends, row_at = word_bounds(part, at, gaps)
        yield a, piece_hashes(part, starts, ends), row_at


def shingles(words: np.ndarray, row_at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words within a row, and each row's first run.

    A row with fewer words, but at least one, has its whole word sequence as its only run.
    """
    counts = np.diff(row_at)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    at = np.concatenate([[0], np.cumsum(runs)])
    row = np.repeat(np.arange(len(counts)), runs)
    first = row_at[row] + np.arange(at[-1]) - at[row]
    length = np.minimum(counts[row], size)
    total = length.astype(np.uint64)
    for k in range(size):
        use = length > k
        term = np.where(use, words[np.minimum(first + k, max(len(words) - 1, 0))], 0) if len(words) else total
        total = mix(total * np.uint64(_ODD) + term.astype(np.uint64)) if k + 1 == size else total * np.uint64(_ODD) + term
    return total, at


def line_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    r"""Start and end of every line of every row (rows split at \n, an empty row is one
    empty line), and for each row (n + 1 values) the lines before it."""
    breaks = np.flatnonzero(data == 10)
    rows = len(offsets) - 1
    row_of_break = np.searchsorted(offsets, breaks, "right") - 1
    starts = np.concatenate([offsets[:-1], breaks + 1])
    ends = np.concatenate([offsets[1:], breaks])
    row = np.concatenate([np.arange(rows), row_of_break])
    starts = starts[np.lexsort((starts, row))]
    ends = ends[np.lexsort((ends, row))]
    return starts, ends, np.searchsorted(np.sort(row), np.arange(rows + 1))


def strip(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pieces without white space at both ends."""
    solid = np.flatnonzero(~SPACE[data])
    if not len(solid):
        return starts, starts
    i, j = np.searchsorted(solid, starts), np.searchsorted(solid, ends) - 1
    empty = i > j
    first, last = solid[np.minimum(i, len(solid) - 1)], solid[np.maximum(j, 0)] + 1
    return np.where(empty, starts, first), np.where(empty, starts, last)
