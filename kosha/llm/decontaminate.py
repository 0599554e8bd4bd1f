"""Finds benchmark items in a corpus, also where some of their words were replaced.

A seed is a fixed mask over consecutive words: the hash of a position covers only the words
under the mask, so words between them may differ. Positions of a document and of a benchmark
item with equal seed hashes are aligned, and the words around the hit are compared.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kosha.llm.words import _BASE, SPACES, chunks, mix, split_words, word_hashes

# 1: the word counts, 0: any word. Among 13 consecutive words with any two replaced, at least
# one of the masks is intact at some position.
MASKS = ("111011001011", "110100111011", "101111010011", "111111", "11001011011")
# Items with fewer words are looked up by contiguous parts.
MASKED_WORDS = 13
BLOCK_WORDS = 2_000_000
SEPARATORS = SPACES + string.punctuation.encode()


def seed_hashes(words: np.ndarray, mask: str) -> np.ndarray:
    """The hash of the words under the mask, for each position where the mask fits."""
    count = max(len(words) - len(mask) + 1, 0)
    total = np.full(count, int(mask, 2), np.uint64)
    for j, bit in enumerate(mask):
        if bit == "1":
            total = total * _BASE + words[j : j + count]
    return mix(total)


class Seeds:
    """Seed hashes of a bounded block of benchmark items, with their positions."""

    def __init__(self, items: list[np.ndarray], percent: int = 80):
        self.items = items
        self.masks = []
        seeds = {mask: [] for mask in MASKS}
        for i, x in enumerate(items):
            if len(x) >= MASKED_WORDS:
                for mask in MASKS:
                    own = seed_hashes(x, mask)
                    seeds[mask].append((np.full(len(own), i), np.arange(len(own)), own))
            elif len(x):
                # One part more than words may differ, so one of the parts is always intact.
                for part in np.array_split(np.arange(len(x)), len(x) * (100 - percent) // 100 + 1):
                    mask = "1" * len(part)
                    seeds.setdefault(mask, []).append((np.array([i]), part[:1], seed_hashes(x[part], mask)))
        for mask, own in seeds.items():
            if own:
                item, at, hashes = (np.concatenate(c) for c in zip(*own))
                order = np.argsort(hashes, kind="stable")
                near = np.zeros(1 << 20, bool)
                near[hashes & np.uint64((1 << 20) - 1)] = True
                self.masks.append((mask, near, hashes[order], item[order], at[order]))

    def hits(self, words: np.ndarray) -> np.ndarray:
        """Distinct (item, document position of the item's first word), for all seed matches."""
        found = [np.zeros((0, 2), np.int64)]
        for mask, near, hashes, item, at in self.masks:
            own = seed_hashes(words, mask)
            place = np.flatnonzero(near[own & np.uint64((1 << 20) - 1)])
            low, high = (np.searchsorted(hashes, own[place], side=s) for s in ("left", "right"))
            count = high - low
            total = np.cumsum(count)
            k = np.repeat(low - total + count, count) + np.arange(total[-1] if len(total) else 0)
            found.append(np.stack([item[k], np.repeat(place, count) - at[k]], 1))
        return np.unique(np.concatenate(found), axis=0)


def overlap(words: np.ndarray, item: np.ndarray, shift: int, window: int, percent: int) -> tuple[int, int, int]:
    """First document word, length and equal words of an aligned overlap; length 0 if too weak.

    Every run of ``window`` aligned words (the whole item if shorter) with ``percent`` % equal
    belongs to the overlap.
    """
    a, b = max(0, -shift), min(len(item), len(words) - shift)
    window = min(window, len(item))
    if b - a < window:
        return 0, 0, 0
    same = np.concatenate([[0], np.cumsum(words[a + shift : b + shift] == item[a:b])])
    good = np.flatnonzero(100 * (same[window:] - same[:-window]) >= percent * window)
    if not len(good):
        return 0, 0, 0
    first, last = int(good[0]), int(good[-1]) + window
    return a + shift + first, last - first, int(same[last] - same[first])


def _blocks(benchmark: DataFrame) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    """The items' ids and word hashes, in blocks of at most about ``BLOCK_WORDS`` words."""
    kind = benchmark.select("item_id").limit(0).toArrow().schema.field(0).type
    ids, items = [], []
    for row in benchmark.select("item_id", "text").toLocalIterator():
        ids.append(row.item_id)
        items.append(word_hashes(split_words(pa.array([row.text], pa.string()), True, SEPARATORS)))
        if sum(map(len, items)) > BLOCK_WORDS:
            yield pa.array(ids, kind), items
            ids, items = [], []
    yield pa.array(ids, kind), items


def find_overlaps(docs: DataFrame, benchmark: DataFrame, window: int = 13, percent: int = 80) -> DataFrame:
    """All overlaps of ``docs`` (doc_id, text) with ``benchmark`` (item_id, text).

    Words are compared without case and punctuation. An overlap has at least ``window``
    aligned words (or the whole item, if shorter) of which ``percent`` % are equal. Returns
    ``doc_id``, ``item_id``, ``doc_start`` (word position), ``n_words`` and ``n_equal``.

    The benchmark is a query set: it is read in blocks of bounded size, each held against all
    documents in one pass without a shuffle. Null and empty texts match nothing; null ids are
    carried along; repeated rows are each reported; other columns are ignored.
    """
    kinds = [t.schema[c].dataType.simpleString() for t, c in ((docs, "doc_id"), (benchmark, "item_id"))]
    schema = f"doc_id {kinds[0]}, item_id {kinds[1]}, doc_start long, n_words long, n_equal long"
    result = None
    for ids, items in _blocks(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast((ids, Seeds(items, percent)))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            ids, seeds = shared.value
            for batch in chunks(batches):
                words = split_words(batch.column("text"), True, SEPARATORS)
                hashes, first = word_hashes(words), words.first
                rows = set()
                for item, shift in seeds.hits(hashes).tolist():
                    # The item's overlap lies in the text that holds the hit, or in its neighbours.
                    low = int(np.searchsorted(first, max(shift, 0), side="right")) - 1
                    high = int(np.searchsorted(first, min(shift + len(seeds.items[item]), len(hashes)), side="left"))
                    for doc in range(max(low, 0), high):
                        own = hashes[first[doc] : first[doc + 1]]
                        start, size, same = overlap(own, seeds.items[item], shift - int(first[doc]), window, percent)
                        if size:
                            rows.add((doc, item, start, size, same))
                doc, item, *rest = zip(*sorted(rows)) if rows else [()] * 5
                yield pa.record_batch(
                    [batch.column("doc_id").take(pa.array(doc, pa.int64())), ids.take(pa.array(item, pa.int64()))]
                    + [pa.array(x, pa.int64()) for x in rest],
                    ["doc_id", "item_id", "doc_start", "n_words", "n_equal"],
                )

        found = docs.select("doc_id", "text").mapInArrow(search, schema)
        result = found if result is None else result.union(found)
    return result
