"""Words, word hashes and n-gram hashes of whole Arrow text columns, without a loop per word.

A word is a run of bytes other than the ASCII white space characters (space, tab, line
feed, vertical tab, form feed, carriage return). Texts are handled in chunks of a few
megabytes, so memory is bounded by the chunk size or the longest single text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 2 << 20

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

# Fixed odd multipliers and byte values: hashes must agree between all tasks and runs.
_RANDOM = np.random.RandomState(20240229)
_BYTE = _RANDOM.randint(1, 2**63, 256).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_PLACE = _RANDOM.randint(1, 2**62, 64).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of the 64-bit values over the whole word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_table(base: int, length: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for every position of a chunk."""
    table = _powers.get(base)
    if table is None or len(table) < length:
        table = np.full(max(length, CHUNK_BYTES), base, np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        if length <= 2 * CHUNK_BYTES:
            _powers[base] = table
    return table[:length]


@dataclass
class Words:
    """All words of the texts ``first`` to ``first + n_texts - 1`` of a column."""

    first: int
    n_texts: int
    data: np.ndarray     # bytes of the texts, one after the other
    offsets: np.ndarray  # where each text begins, and the end of the last
    text: np.ndarray     # for each word, its text within the chunk
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.bincount(self.text, minlength=self.n_texts)


def _chunks(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    begin = 0
    while begin < len(offsets) - 1:
        stop = int(np.searchsorted(offsets, offsets[begin] + CHUNK_BYTES, "right")) - 1
        stop = min(max(stop, begin + 1), len(offsets) - 1)
        yield begin, stop
        begin = stop


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and its offsets; a null text counts as empty."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), offsets


def iter_words(column: pa.Array, lower: bool = True) -> Iterator[Words]:
    """The words of each chunk of texts; A-Z are lower-cased before hashing if asked."""
    if not len(column):
        return
    data, offsets = text_bytes(column)
    for first, stop in _chunks(offsets):
        own = offsets[first:stop + 1] - offsets[first]
        raw = data[offsets[first]:offsets[stop]]
        size = len(raw)
        letters = _LOWER[raw] if lower else raw
        solid = np.zeros(size + 2, bool)
        solid[1:-1] = ~_IS_SPACE[raw]
        cut = np.zeros(size + 2, bool)
        cut[own + 1] = True
        start = np.flatnonzero(solid[1:-1] & (~solid[:-2] | cut[1:-1]))
        end = np.flatnonzero(solid[1:-1] & (~solid[2:] | cut[2:])) + 1
        total = np.zeros(size + 1, np.uint64)
        np.cumsum(_BYTE[letters] * _power_table(_BASE, size), out=total[1:])
        hashes = mix((total[end] - total[start]) * _power_table(_BASE_INVERSE, size)[start])
        text = np.searchsorted(own, start, "right") - 1
        yield Words(first, stop - first, raw, own, text, start, end, hashes)


def ngrams(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The text and the hash of every run of ``n`` words.

    A text with fewer words gives its whole word sequence as its only run.
    """
    count = len(words.hash)
    counts = words.counts
    place = np.arange(count) - np.repeat(np.cumsum(counts) - counts, counts)
    left = np.repeat(counts, counts) - place
    total = np.zeros(count, np.uint64)
    for j in range(min(n, count)):
        total[:count - j] += np.where(left[:count - j] > j, words.hash[j:], 0) * _PLACE[j]
    whole = (left >= n) | (place == 0)
    return words.text[whole], mix(total[whole])


def distinct_per_text(text: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct hashes in rising order. ``text`` must already be in order."""
    hashes = hashes.copy()
    cuts = np.flatnonzero(np.diff(text)) + 1
    for run in np.split(hashes, cuts):
        run.sort()
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
    return text[new], hashes[new]


def starts_of(text: np.ndarray, n_texts: int) -> np.ndarray:
    """Where each text's entries begin in arrays ordered by text, and the end of the last."""
    return np.searchsorted(text, np.arange(n_texts + 1))


def run_hashes(words: Words, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The hash of each word sequence from ``first`` up to, not including, ``last``."""
    size = len(words.hash)
    total = np.zeros(size + 1, np.uint64)
    np.cumsum(words.hash * _power_table(_BASE, size), out=total[1:])
    return mix((total[last] - total[first]) * _power_table(_BASE_INVERSE, size)[first])
