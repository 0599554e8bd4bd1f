"""Toxic documents and their offending sentences, learned from document labels alone.

Each sentence has a hidden toxicity. A document is toxic when any of its sentences is, so its
score is the noisy-or of theirs. Fitting that score to document labels teaches the sentence
model which words matter, without any labelled sentence.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from kosha.llm.words import SPACES, Words, chunks, span_hashes, split_words, word_hashes

SLOTS = 1 << 22
STEMS = (4, 5)
SENTENCE_ENDS = b".!?\n"
SEPARATORS = SPACES + string.punctuation.encode()


def sentences(column: pa.Array) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    """Words, their model slots, the first word of each sentence, and each text's first sentence.

    A word has slots for itself and for its first bytes, since insults take many endings. One
    repeated right after itself counts once: its slots are 0, which has no weight.
    """
    words = split_words(column, True, SEPARATORS)
    ends = np.zeros(256, bool)
    ends[list(SENTENCE_ENDS)] = True
    part = np.cumsum(ends[words.data])[words.starts] if len(words.starts) else np.zeros(0, np.int64)
    begin = np.ones(len(part), bool)
    begin[1:] = part[1:] != part[:-1]
    begin[words.first[:-1][words.first[:-1] < len(part)]] = True
    first = np.flatnonzero(begin)
    whole, letters = word_hashes(words), words.data.astype(np.uint64) + np.uint64(1)
    stems = [span_hashes(letters, words.starts, np.minimum(words.ends, words.starts + n)) for n in STEMS]
    slots = (np.stack([whole, *stems], 1) % (SLOTS - 1)).astype(np.int32) + 1
    slots[1:][(whole[1:] == whole[:-1]) & ~begin[1:]] = 0
    return words, slots, first, np.searchsorted(first, words.first)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(toxic: np.ndarray, sentences: pa.Array, ridge: float = 3e-5, steps: int = 150) -> tuple[np.ndarray, float]:
    """Word weights and a bias, by gradient steps on the noisy-or likelihood.

    ``sentences`` holds the word slots of each sentence of each text. Words that are
    not clearly more frequent in toxic texts keep weight 0.
    """
    weights = np.zeros(SLOTS, np.float32)
    inner = sentences.flatten()
    n, count = len(sentences), len(inner)
    if not count or not toxic.any():
        return weights, -12.0
    slots = inner.flatten().to_numpy()
    sentence = np.repeat(np.arange(count, dtype=np.int32), inner.value_lengths().to_numpy())
    text = np.repeat(np.arange(n), sentences.value_lengths().to_numpy())
    pairs = text[sentence]
    pairs *= SLOTS
    pairs += slots
    pairs.sort()
    pairs = pairs[np.append(True, pairs[1:] != pairs[:-1])]
    seen = np.bincount(pairs % SLOTS, minlength=SLOTS)
    blamed = np.bincount(pairs[toxic[pairs // SLOTS]] % SLOTS, minlength=SLOTS)
    del pairs
    common = 1 + np.flatnonzero(blamed[1:] >= 2 + 3 * toxic.mean() * seen[1:])
    index = np.full(SLOTS, -1, np.int32)
    index[common] = np.arange(len(common))
    known = index[slots] >= 0
    word, sentence = index[slots[known]], sentence[known]
    w = np.zeros(len(common) + 1)
    w[-1] = -6
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for t in range(1, steps + 1):
        p = _sigmoid(np.bincount(sentence, w[word], count) + w[-1])
        none = np.exp(np.bincount(text, np.log1p(-p), n))
        # Pull on each sentence: its own p where the text is clean, its share of blame where not.
        pull = np.where(toxic[text], -p * (none / np.maximum(1 - none, 1e-9))[text], p)
        grad = np.append(np.bincount(word, pull[sentence], len(common)), pull.sum()) / n
        grad[:-1] += ridge * w[:-1]
        mean = 0.9 * mean + 0.1 * grad
        square = 0.99 * square + 0.01 * grad**2
        w -= 0.15 * (mean / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.99**t)) + 1e-6)
    weights[common] = w[:-1]
    return weights, float(w[-1])


def _training_texts(docs: DataFrame, labels: DataFrame, max_texts: int, max_bytes: int) -> DataFrame:
    """``toxic`` and ``text`` of at most ``max_texts`` labelled texts with ``max_bytes`` in all.

    They are taken by a hash of their id. Texts over a hundredth of ``max_bytes`` are left out, so
    that no single one takes the place of many. Of rows with one id, one text is taken.
    """
    by_hash = F.xxhash64("doc_id"), F.col("doc_id")
    sample = labels.orderBy(*by_hash).limit(max_texts)
    # At most ``max_texts`` rows of two numbers meet in the running total.
    sizes = docs.join(F.broadcast(sample.select("doc_id").distinct()), "doc_id").groupBy("doc_id").agg(
        F.max(F.coalesce(F.octet_length("text"), F.lit(0))).alias("size")
    )
    fitting = sizes.where(F.col("size") * 100 <= max_bytes).withColumn("total", F.sum("size").over(W.orderBy(*by_hash)))
    chosen = sample.groupBy("doc_id").agg(F.max("toxic").alias("toxic")).join(fitting.where(F.col("total") <= max_bytes), "doc_id")
    return docs.join(F.broadcast(chosen), "doc_id").groupBy("doc_id", "toxic").agg(F.max("text").alias("text")).select("toxic", "text")


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    held_out: Column,
    threshold: float = 0.7,
    max_training_texts: int = 8000,
    max_training_bytes: int = 64 << 20,
) -> DataFrame:
    """Score all texts for toxicity with a model of the labelled ones that are not ``held_out``.

    The model is fitted on at most ``max_training_texts`` labelled texts of at most
    ``max_training_bytes`` together, chosen by a hash of their id; ones over a hundredth of that
    size are not learned from. Every text is scored as a whole. Only words enter a score. Returns one row per input row: ``doc_id``,
    ``held_out``, ``score`` (0 to 1), ``predicted`` (1 from ``threshold`` on) and
    ``offending``, the sentences whose own score reaches one half.

    A null or empty text scores 0. Null labels are not learned from; repeated rows are scored
    alike; other columns are ignored. Without labels every score is about 0.
    """
    docs = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "text")
    known = (
        labels.withColumn("held_out", F.coalesce(held_out, F.lit(False)))
        .where("not held_out and toxic is not null and doc_id is not null")
        .select("doc_id", F.col("toxic").cast("int"))
    )

    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            words, slot, first, text = sentences(batch.column("text"))
            inner = pa.ListArray.from_arrays(slot.shape[1] * np.append(first, len(slot)).astype(np.int32), slot.ravel())
            yield pa.record_batch(
                [batch.column("toxic"), pa.ListArray.from_arrays(text.astype(np.int32), inner)], ["toxic", "sentences"]
            )

    rows = (
        _training_texts(docs, known, max_training_texts, max_training_bytes)
        .mapInArrow(slots, "toxic int, sentences array<array<int>>")
        .toArrow()
    )
    model = docs.sparkSession.sparkContext.broadcast(fit(rows["toxic"].to_numpy() > 0, rows["sentences"].combine_chunks()))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, bias = model.value
        for batch in chunks(batches):
            words, slot, first, text = sentences(batch.column("text"))
            total = np.concatenate([[0], np.cumsum(weights[slot].sum(1), dtype=np.float64)])
            last = np.append(first[1:], len(slot))[: len(first)]
            p = _sigmoid(total[last] - total[first] + bias)
            none = np.concatenate([[0], np.cumsum(np.log1p(-p))])[text]
            marked = np.flatnonzero(p >= 0.5)
            found = [words.text(first[i], last[i] - 1).decode("utf-8", "replace") for i in marked]
            yield pa.record_batch(
                [batch.column("doc_id"), batch.column("held_out"), pa.array(-np.expm1(np.minimum(np.diff(none), 0)))]
                + [pa.ListArray.from_arrays(np.searchsorted(marked, text).astype(np.int32), pa.array(found, pa.string()))],
                ["doc_id", "held_out", "score", "offending"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(score, f"doc_id {kind}, held_out boolean, score double, offending array<string>").select(
        "doc_id", "held_out", "score", (F.col("score") >= threshold).cast("int").alias("predicted"), "offending"
    )
