"""Removal of long word sequences that already occurred earlier in the corpus.

Every window of consecutive words is an edge of a De Bruijn graph. The graph is built in
compacted form: consecutive windows with the same rarest inner word sequence (their anchor)
form one path segment, and equal segments are one node with all its source coordinates. Where
an anchor has a single segment the path does not branch, and the segment's first coordinates
decide for all its windows at once. Only where an anchor branches are the windows of its
segments compared one by one.

A passage in very many texts would bring all its places into one task. So copies are first
looked for among the texts that a task reads together: only the earliest place there goes on
to the comparison by content, and the others, known to be repeats, are spread over all tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kosha.llm.tables import mark_likely
from kosha.llm.words import Words, chunks, mix, span_hashes, split_words, window_hashes, word_hashes
from kosha.session import stored

ANCHOR_WORDS = 12


def path_segments(words: Words, window: int, anchor: int) -> tuple[np.ndarray, ...]:
    """Text, first word, number of windows, anchor hash and content hash of each segment.

    A segment is a longest run of windows of one text whose smallest anchor is the same one.
    It depends on nothing but the words around it, so equal windows always have equal anchors.
    """
    hashes = word_hashes(words)
    inner, width = window_hashes(hashes, anchor), window - anchor + 1
    count = max(len(hashes) - window + 1, 0)
    least = inner[:count].copy()
    for j in range(1, width):
        np.minimum(least, inner[j : j + count], out=least)
    at = np.zeros(count, np.int64)
    for j in range(width - 1, -1, -1):
        at = np.where(inner[j : j + count] == least, np.arange(j, j + count), at)
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    inside = text[:count] == text[window - 1 : window - 1 + count]
    change = np.ones(count, bool)
    change[1:] = (at[1:] != at[:-1]) | ~inside[:-1]
    begin = np.flatnonzero(change & inside)
    stop = np.append(np.flatnonzero(change | ~inside), count)
    size = stop[np.searchsorted(stop, begin, side="right")] - begin
    doc = text[begin]
    return doc, begin - words.first[doc], size, least[begin], span_hashes(hashes, begin, begin + size + window - 1)


def _later_copies(texts: pa.RecordBatch, doc: np.ndarray, content: np.ndarray) -> np.ndarray:
    """Which rows have the content of an earlier place in the same texts.

    ``doc`` is each row's text. The rows of a text have to be in the order of their places.
    """
    number, doc_id = (texts.column(c).to_numpy() for c in ("number", "doc_id"))
    rank = np.empty(len(number), np.int64)
    rank[np.lexsort((number, doc_id))] = np.arange(len(number))
    order = np.lexsort((rank[doc], content))
    later = np.zeros(len(content), bool)
    later[order[1:]] = content[order[1:]] == content[order[:-1]]
    return later


def _scattered(texts: pa.RecordBatch, doc: np.ndarray, start: np.ndarray) -> np.ndarray:
    """A hash of each place, to spread rows that no other row has to meet."""
    return mix(mix(texts.column("number").to_numpy().view(np.uint64))[doc] + start.astype(np.uint64))


def _segments(docs: DataFrame, window: int, anchor: int) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            doc, start, size, key, content = path_segments(split_words(batch.column("text")), window, anchor)
            later = _later_copies(batch, doc, content)
            key = np.where(later, _scattered(batch, doc, start), key)
            yield pa.record_batch(
                [batch.column("doc_id").take(pa.array(doc)), batch.column("number").take(pa.array(doc)), pa.array(start.astype(np.int32)), pa.array(size.astype(np.int32))]
                # Anchors only bring segments together, so half of their hash is enough.
                + [pa.array((key >> np.uint64(32)).astype(np.uint32).view(np.int32)), pa.array(content.view(np.int64)), pa.array(later)],
                ["doc_id", "number", "start", "size", "anchor", "content", "later"],
            )

    return docs.mapInArrow(cut, "doc_id long, number long, start int, size int, anchor int, content long, later boolean")


def _open_windows(docs: DataFrame, window: int) -> DataFrame:
    """The single windows of the segments listed in column ``open`` of each text."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            words = split_words(batch.column("text"))
            hashes = window_hashes(word_hashes(words), window)
            spans = batch.column("open")
            doc = np.repeat(np.arange(len(spans)), spans.value_lengths().to_numpy())
            start, size = (spans.flatten().field(k).to_numpy() for k in ("start", "size"))
            total = np.cumsum(size)
            own = np.repeat(start - total + size, size) + np.arange(total[-1] if len(total) else 0)
            doc = np.repeat(doc, size)
            order = np.lexsort((own, doc))
            doc, own = doc[order], own[order]
            content = hashes[words.first[doc] + own]
            later = _later_copies(batch, doc, content)
            content = np.where(later, _scattered(batch, doc, own), content)
            yield pa.record_batch(
                [batch.column("doc_id").take(pa.array(doc)), batch.column("number").take(pa.array(doc)), pa.array(own.astype(np.int32)), pa.array(content.view(np.int64)), pa.array(later)],
                ["doc_id", "number", "start", "content", "later"],
            )

    return docs.mapInArrow(windows, "doc_id long, number long, start int, content long, later boolean")


def _without(words: Words, doc: int, spans: list[dict], window: int) -> tuple[int, str, str]:
    """Words removed from one text, the digest of its kept words, and the kept text."""
    a, b = int(words.first[doc]), int(words.first[doc + 1])
    change = np.zeros(b - a + 1, np.int64)
    for s in spans:
        change[s["start"]] += 1
        change[s["start"] + s["size"] + window - 1] -= 1
    kept = np.cumsum(change[:-1]) == 0
    edges = np.flatnonzero(np.diff(np.concatenate([[False], kept, [False]])))
    parts = [words.text(a + i, a + j - 1) for i, j in zip(edges[::2], edges[1::2])]
    plain = b" ".join(words.data[s:e].tobytes() for s, e in zip(words.starts[a:b][kept], words.ends[a:b][kept]))
    return int((~kept).sum()), hashlib.sha256(plain).hexdigest(), b"\n".join(parts).decode("utf-8", "replace")


def remove_repeats(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove each word inside a ``window``-word sequence that also starts earlier.

    Earlier means in a text with a smaller ``doc_id``, or before it in the same text. Sequences
    are judged on the input, not on what is left. Returns one row per input row: ``row`` (all
    input columns but the text), ``n_words``, ``n_removed``, ``kept_sha256`` (of the kept words
    joined by one space) and ``kept_text`` (the kept parts as they were, joined by line ends).

    A null or short text is kept whole. Ids order the texts; of rows with the same id, any one
    comes first and keeps its text. Rows with a null id are kept whole and not compared. Texts
    may be of any length; an empty table gives an empty one.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text", F.struct(*(c for c in docs.columns if c != "text")).alias("row"))
    # Stored, because a row could get another number when it is read again.
    docs = stored(docs.withColumn("number", F.monotonically_increasing_id()), "numbered-texts")
    known = docs.where("doc_id is not null").select("doc_id", "number", "text")
    by_segment = W.partitionBy("anchor", "content").orderBy("doc_id", "number", "start")
    by_anchor = W.partitionBy("anchor")
    found = (
        _segments(known, window, min(ANCHOR_WORDS, window))
        .withColumn("repeated", F.col("later") | (F.row_number().over(by_segment) > 1))
        .withColumn("branches", F.min("content").over(by_anchor) < F.max("content").over(by_anchor))
        .where("repeated or branches")
        .select("doc_id", "number", "start", "size", "repeated")
    )
    found = stored(found, "path-segments")
    branching = found.where("not repeated").groupBy("number").agg(F.collect_list(F.struct("start", "size")).alias("open"))
    windows = _open_windows(
        mark_likely(known, found.where("not repeated"), "number", "wanted").where("wanted").drop("wanted").join(branching, "number"),
        window,
    )
    by_content = W.partitionBy("content", "later").orderBy("doc_id", "number", "start")
    later = windows.withColumn("nth", F.row_number().over(by_content)).where("later or nth > 1")
    spans = stored(
        found.where("repeated")
        .select("number", "start", "size")
        .union(later.select("number", "start", F.lit(1)))
        .groupBy("number")
        .agg(F.collect_list(F.struct("start", "size")).alias("spans")),
        "repeated-spans",
    )

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            words = split_words(batch.column("text"))
            spans = batch.column("spans").to_pylist()
            removed, digest, text = zip(*(_without(words, i, s or [], window) for i, s in enumerate(spans)))
            yield pa.record_batch(
                [batch.column("row"), pa.array(np.diff(words.first)), pa.array(removed, pa.int64()), pa.array(digest), pa.array(text)],
                ["row", "n_words", "n_removed", "kept_sha256", "kept_text"],
            )

    marked = mark_likely(docs, spans, "number", "touched")
    touched = marked.where("touched").join(spans, "number", "left").select("row", "text", "spans")
    whole = marked.where("not touched").select("row", "text", F.lit(None).cast(spans.schema["spans"].dataType).alias("spans"))
    schema = T.StructType(
        [docs.schema["row"], T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())]
        + [T.StructField("kept_sha256", T.StringType()), T.StructField("kept_text", T.StringType())]
    )
    return touched.union(whole).mapInArrow(remove, schema)
