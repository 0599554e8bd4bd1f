"""Words of many texts at once, as numpy arrays over the texts' UTF-8 bytes.

A word is a maximal run of bytes that are not ASCII white space. All separators are ASCII, so
cutting bytes cuts UTF-8 text correctly. Word hashes are differences of one running polynomial
sum, so a batch costs a few vector operations and no Python loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = b" \t\n\x0b\x0c\r"
CHUNK_BYTES = 1 << 20

_STEP = np.uint64(0x9E3779B97F4A7C15)
_BASE = np.uint64(0xD6E8FEB86659FD93)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class Words(NamedTuple):
    """Words of a batch: byte range of each, and where each text's words begin."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # text i has words first[i] to first[i + 1]

    def text(self, i: int, j: int) -> bytes:
        """The bytes from the start of word i to the end of word j."""
        return self.data[self.starts[i] : self.ends[j]].tobytes()


def mix(h: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all bits."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * _STEP)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, for exponents 0 to n."""
    if len(_powers[0]) <= n:
        for k, base in enumerate((_BASE, _BASE_INVERSE)):
            steps = np.full(n + 1, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0], _powers[1]


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of ``values[start:end]`` for each range; equal runs have equal hashes."""
    power, inverse = _power_tables(len(values))
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * power[: len(values)], dtype=np.uint64, out=total[1:])
    return mix((total[ends] - total[starts]) * inverse[starts] + (ends - starts).astype(np.uint64) * _STEP)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and the offset of each text in them; a null text is empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column) or column.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of runs of True that do not cross texts, and each text's first run."""
    begin = inside.copy()
    begin[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(inside)]
    begin[edges] = inside[edges]
    finish = inside.copy()
    finish[:-1] &= ~inside[1:]
    edges = offsets[1:][offsets[1:] > 0] - 1
    finish[edges] = inside[edges]
    starts = np.flatnonzero(begin)
    return starts, np.flatnonzero(finish) + 1, np.searchsorted(starts, offsets)


def split_words(column: pa.Array, lower: bool = False, separators: bytes = SPACES) -> Words:
    """Split every text of a column into words; ``lower`` turns A-Z into a-z first."""
    data, offsets = text_bytes(column)
    is_word = np.ones(256, bool)
    is_word[list(separators)] = False
    starts, ends, first = runs(is_word[data], offsets)
    return Words(_LOWER[data] if lower else data, starts, ends, first)


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of each word."""
    return span_hashes(_BYTE[words.data], words.starts, words.ends)


def chunks(batches: Iterator[pa.RecordBatch], limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into row ranges of about ``limit`` text bytes; a longer text stands alone."""
    for batch in batches:
        if batch.num_rows:
            size = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
            part = np.cumsum(size, dtype=np.int64) // limit
            cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
            yield from (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` consecutive words; windows across texts are the caller's to skip."""
    count = max(len(hashes) - size + 1, 0)
    total = np.full(count, size, np.uint64)
    for j in range(size):
        total = total * _BASE + hashes[j : j + count]
    return mix(total)


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Each text's sorted distinct ``size``-word shingles, lower-cased, as hashes.

    A shorter text is one shingle, its whole word sequence; a text without words has none.
    """
    words = split_words(column, lower=True)
    hashes = word_hashes(words)
    windows = window_hashes(hashes, size)
    for a, b in zip(words.first.tolist(), words.first.tolist()[1:]):
        found = np.sort(windows[a : b - size + 1] if b - a >= size else window_hashes(hashes[a:b], max(b - a, 1)))
        yield found[np.append(found[1:] != found[:-1], True)] if len(found) else found
