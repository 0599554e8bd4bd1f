"""Exact Jaccard similarity join of word-shingle sets, with each text's linked component.

Two sets can only be similar when they share a shingle among the few rarest of each. Sets with
such a common shingle meet in a group. Inside a group, inverted lists are ordered by set size,
so a lookup skips the block of sets that are too small, and a set's overlaps are derived from
those of the set before it when the two differ in little: only the lists of differing shingles
are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kosha.llm.components import components
from kosha.llm.tables import mark_likely, summed_arrays
from kosha.llm.words import chunks, mix, shingle_sets
from kosha.session import stored

# Counters that estimate how common each shingle is. They only order the shingles, so their
# fixed number bounds memory and never affects which pairs are found.
COUNTERS = 1 << 20
GROUP_SHINGLES = 2_000_000


def _describe(docs: DataFrame, words: int) -> DataFrame:
    """Per text the size and a hash of its shingle set; per task one row of shingle counts."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "n_shingles", "set_key", "counts"]
        counts, waiting, ids = np.zeros(COUNTERS, np.uint32), [], None
        for batch in chunks(batches):
            ids = batch.column("doc_id")
            sets = list(shingle_sets(batch.column("text"), words))
            waiting += sets
            if sum(map(len, waiting)) > COUNTERS:
                counts += np.bincount(np.concatenate(waiting) % COUNTERS, minlength=COUNTERS).astype(np.uint32)
                waiting = []
            keys = [int(mix(mix(s).sum(keepdims=True))[0].astype(np.int64)) if len(s) else None for s in sets]
            yield pa.record_batch(
                [ids, pa.array([len(s) for s in sets], pa.int64()), pa.array(keys, pa.int64()), pa.nulls(len(sets), pa.binary())], names
            )
        if ids is not None:
            if waiting:
                counts += np.bincount(np.concatenate(waiting) % COUNTERS, minlength=COUNTERS).astype(np.uint32)
            empty = pa.nulls(1, pa.int64())
            yield pa.record_batch([pa.nulls(1, ids.type), empty, empty, pa.array([counts.tobytes()], pa.binary())], names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        describe, f"doc_id {kind}, n_shingles long, set_key long, counts binary"
    )


def _prefixes(docs: DataFrame, words: int, percent: int, counts: np.ndarray) -> DataFrame:
    """The rarest shingles of each text, and a bitmap of all.

    Any similar set has one of these shingles among its own rarest.
    """
    shared = docs.sparkSession.sparkContext.broadcast(counts)

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            keys, bits = [], []
            for s in shingle_sets(batch.column("text"), words):
                bits.append(parity_bits(s))
                size = len(s) - -(-percent * len(s) // 100) + 1 if len(s) else 0
                keys.append(s[np.argsort(shared.value[s % COUNTERS], kind="stable")[:size]].view(np.int64))
            ends = np.cumsum([0, *map(len, keys)], dtype=np.int32)
            yield pa.record_batch(
                [batch.column("doc_id"), pa.ListArray.from_arrays(ends, np.concatenate(keys)), pa.array(bits, pa.binary())],
                ["doc_id", "keys", "bits"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(rarest, f"doc_id {kind}, keys array<long>, bits binary")


def parity_bits(shingles: np.ndarray) -> bytes:
    """One bit for each slot that an odd number of the set's shingles fall into.

    There are about as many slots as shingles, in a power of two. Two bitmaps differ in at most
    as many bits as their sets differ in shingles.
    """
    slots = max(64, 1 << max(len(shingles) - 1, 0).bit_length())
    odd = np.bincount((shingles % np.uint64(slots)).astype(np.int64), minlength=slots) % 2
    return np.packbits(odd.astype(bool), bitorder="little").tobytes()


def may_link(sizes: np.ndarray, bitmaps: list[bytes], percent: int) -> np.ndarray:
    """For each set, whether its bitmap allows a link with any other set."""
    found = np.zeros(len(sizes), bool)
    order = np.argsort(sizes, kind="stable")
    length = np.array([len(b) for b in bitmaps])
    for level in sorted(set(length.tolist())):
        # Similar sizes have bitmaps of equal length or of twice the length, folded here.
        at = order[(length[order] == level) | (length[order] == 2 * level)]
        rows = [np.frombuffer(bitmaps[i], np.uint64).reshape(-1, level // 8) for i in at]
        bits, size = np.stack([r[0] ^ r[1] if len(r) == 2 else r[0] for r in rows]), sizes[at]
        low = np.searchsorted(100 * size, percent * size)
        for i, a in enumerate(low.tolist()):
            differing = np.bitwise_count(bits[a:i] ^ bits[i]).sum(1, dtype=np.int64)
            total = size[a:i] + size[i]
            close = np.flatnonzero((100 + percent) * differing <= (100 - percent) * total)
            if len(close):
                found[at[i]] = found[at[close + a]] = True
    return found


def link_sets(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Pairs (id, smallest id linked with it) over all sets of one group."""
    order = sorted(range(len(sets)), key=lambda i: (len(sets[i]), ids[i]))
    ids, sets = ids[order], [sets[i] for i in order]
    size = np.array([len(s) for s in sets])
    n = len(sets)
    tokens, local = np.unique(np.concatenate(sets), return_inverse=True)
    sets = np.split(local, np.cumsum(size)[:-1])
    # Inverted lists in one sorted array: shingle, then set by size.
    lists = np.sort(local * n + np.repeat(np.arange(n), size))
    overlap, before = np.zeros(n, np.int64), np.zeros(0, np.int64)
    label = np.arange(n)
    has = np.zeros(len(tokens), bool)

    def add(shingles: np.ndarray, low: int, sign: int) -> None:
        start = np.searchsorted(lists, shingles * n + low)  # skips the sets that are too small
        count = np.searchsorted(lists, shingles * n + n) - start
        total = np.cumsum(count)
        if len(total) and total[-1]:
            at = np.repeat(start - total + count, count) + np.arange(total[-1])
            overlap[:] += sign * np.bincount(lists[at] % n, minlength=n)

    for i, own in enumerate(sets):
        low = int(np.searchsorted(100 * size, percent * size[i]))
        has[before] = True
        new = own[~has[own]]
        has[before] = False
        has[own] = True
        gone = before[~has[before]]
        has[own] = False
        if len(new) + len(gone) < len(own):
            add(new, low, 1)
            add(gone, low, -1)
        else:
            overlap[:] = 0
            add(own, low, 1)
        before = own
        inter = overlap[low:i]
        linked = np.flatnonzero(100 * inter >= percent * (size[low:i] + size[i] - inter)) + low
        if len(linked):
            joined = np.unique(label[linked], return_index=False) if len(linked) < 50 else np.array(sorted(set(label[linked].tolist())))
            label[i] = joined[0]
            if len(joined) > 1:
                label[np.isin(label, joined)] = joined[0]
    smallest = np.full(n, np.iinfo(np.int64).max)
    np.minimum.at(smallest, label, ids)
    pairs = np.stack([ids, smallest[label]], 1)
    return pairs[pairs[:, 0] != pairs[:, 1]].tolist()


def similar_components(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Link texts whose ``words``-word shingle sets have a Jaccard similarity of ``percent`` % or more.

    Every linked pair of different sets counts, and equal sets are one node, so copies cost
    nothing more. Returns one row per input row: ``doc_id``, ``n_shingles`` (size of the set)
    and ``component_id``, the smallest id reachable by links.

    A text without words, or a null text, has no shingles and is its own component. A null id
    gets no part in links. Repeated rows are each returned. Other columns are ignored.
    """
    found = stored(_describe(docs, words), "shingle-sets")
    texts = found.where("counts is null").drop("counts")
    counts = summed_arrays(found, "counts", np.uint32)
    if counts is None:
        return texts.select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    classes = stored(
        texts.where("set_key is not null and doc_id is not null")
        .groupBy("set_key")
        .agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n")),
        "set-classes",
    )
    # One text speaks for each set: its keys and, later, its shingles stand for all copies.
    keys = stored(_prefixes(docs, words, percent, counts).join(classes.select("doc_id", "n"), "doc_id"), "rare-shingles")
    postings = keys.select("doc_id", "n", F.explode("keys").alias("key"))
    common = postings.groupBy("key").agg(F.min("doc_id").alias("pivot"), F.max("doc_id").alias("last")).where("pivot < last")
    members = stored(postings.join(common, "key").select("pivot", "doc_id", "n").distinct(), "join-groups")
    # Split a group that is too large for one task; every two of its blocks meet in some task.
    blocks = members.groupBy("pivot").agg(F.ceil(F.sum("n") / GROUP_SHINGLES).alias("blocks"))
    placed = (
        members.join(blocks, "pivot")
        .withColumn("own", F.pmod(F.xxhash64("doc_id"), "blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .select("doc_id", "pivot", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    )

    def screen(group: pa.Table) -> pa.Table:
        bitmaps = [b.as_py() for b in group.column("bits")]
        keep = may_link(group.column("n").to_numpy().astype(np.int64), bitmaps, percent)
        return group.select(["doc_id", "pivot", "low", "high"]).filter(pa.array(keep))

    # Most groups only share a passage. Their small bitmaps show that, and no set is fetched.
    placed = stored(
        placed.join(keys.select("doc_id", "n", "bits"), "doc_id")
        .groupBy("pivot", "low", "high")
        .applyInArrow(screen, placed.schema),
        "close-members",
    )

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array([s.tobytes() for s in shingle_sets(batch.column("text"), words)], pa.binary())],
                ["doc_id", "shingles"],
            )

    def link(group: pa.Table) -> pa.Table:
        ids = group.column("doc_id").to_numpy().astype(np.int64)
        pairs = link_sets(ids, [np.frombuffer(s.as_py(), np.uint64) for s in group.column("shingles")], percent)
        a, b = zip(*pairs) if pairs else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    wanted = mark_likely(docs.select("doc_id", "text"), placed, "doc_id", "wanted").where("wanted")
    edges = (
        wanted.select("doc_id", "text")
        .mapInArrow(sets, "doc_id long, shingles binary")
        .join(placed, "doc_id")
        .groupBy("pivot", "low", "high")
        .applyInArrow(link, "a long, b long")
    )
    linked = components(edges)
    labels = classes.join(linked, classes["doc_id"] == linked["node"], "left").select(
        "set_key", F.coalesce("component", "doc_id").alias("smallest")
    )
    return texts.join(labels, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("smallest", "doc_id").alias("component_id")
    )
