"""A hidden Markov language model trained and applied over whole corpora.

Hidden states emit word classes: a common word is a class of its own, and rarer words share a
class by their ending. A word's share of its class comes from exact corpus counts, so every
word has a probability while the trained tables keep a fixed size.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kosha.llm.tables import summed_arrays
from kosha.llm.words import chunks, span_hashes, split_words, word_hashes
from kosha.session import stored

STATES = 8
# Words with at least 1/4096 of all tokens have their own class, so there are at most 4096.
OWN_CLASSES = 4096
ENDING_CLASSES = 4096
# Words with at least 1/2**22 of all tokens are looked up in memory, the rest by a join.
COMMON_SHARE = 1 << 22
PARTS = 8
BLOCK = 128
END = 1  # stands for the end of a text, in place of a word hash


class Model(NamedTuple):
    start: np.ndarray
    step: np.ndarray
    emit: np.ndarray  # class by state


def _tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes and ending classes of all texts with an end token after each, and offsets."""
    words = split_words(column, lower=True)
    at = words.first[1:]
    hashes = np.insert(word_hashes(words).view(np.int64), at, END)
    endings = span_hashes(words.data.astype(np.uint64) + np.uint64(1), np.maximum(words.starts, words.ends - 3), words.ends)
    return hashes, np.insert((endings % ENDING_CLASSES).astype(np.int16), at, 0), words.first + np.arange(len(words.first))


def count_words(texts: DataFrame) -> DataFrame:
    """``word`` (hash), ``ending`` (class) and ``c`` for each distinct token of all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, 8 << 20):
            hashes, endings, _ = _tokens(batch.column("text"))
            word, at, n = np.unique(hashes, return_index=True, return_counts=True)
            yield pa.record_batch([pa.array(word), pa.array(endings[at]), pa.array(n)], ["word", "ending", "c"])

    found = texts.select("text").mapInArrow(count, "word long, ending short, c long")
    return found.groupBy("word").agg(F.first("ending").alias("ending"), F.sum("c").alias("c"))


def expected_counts(classes: np.ndarray, ends: np.ndarray, model: Model) -> np.ndarray:
    """Baum-Welch counts of starts, steps and emissions, as one flat array.

    Long texts are cut into blocks of ``BLOCK`` tokens, each begun from the start distribution.
    """
    k = len(model.start)
    starts = np.append(0, ends[:-1])
    begin = np.concatenate([np.arange(a, b, BLOCK) for a, b in zip(starts, ends)])
    size = np.minimum(np.repeat(ends, -(-(ends - starts) // BLOCK)) - begin, BLOCK)
    order = np.argsort(-size, kind="stable")
    begin, size = begin[order], size[order]
    active = [int(np.searchsorted(-size, -t, side="left")) for t in range(BLOCK)]
    steps = size[0]
    emit, step = model.emit.astype(np.float32), model.step.astype(np.float32)
    seen, forward = [], []
    for t in range(steps):
        n = active[t] if t else len(begin)
        seen.append(classes[begin[:n] + t])
        now = emit[seen[t]] * (forward[-1][:n] @ step if t else model.start.astype(np.float32))
        now /= now.sum(1, keepdims=True)
        forward.append(now)
    moves = np.zeros((k, k))
    observed, weights = [], []
    after = np.ones_like(forward[-1])
    for t in range(steps - 1, -1, -1):
        n = len(seen[t])
        state = forward[t] * after[:n]
        state /= state.sum(1, keepdims=True)
        observed.append(seen[t])
        weights.append(state)
        if t:
            ahead = emit[seen[t]] * after[:n]
            before = forward[t - 1][:n]
            ahead /= np.einsum("ij,ij->i", before @ step, ahead)[:, None]
            moves += (before.T @ ahead) * step
            after = np.ones_like(forward[t - 1])
            after[:n] = ahead @ step.T
    observed, weights = np.concatenate(observed), np.concatenate(weights)
    emitted = np.stack([np.bincount(observed, weights[:, j], len(emit)) for j in range(k)], 1)
    return np.concatenate([weights[-len(begin) :].sum(0), moves.ravel(), emitted.ravel()])


def log_likelihoods(classes: np.ndarray, first: np.ndarray, model: Model) -> np.ndarray:
    """Exact log10 probability of each class sequence, by the scaled forward recursion."""
    size = np.diff(first)
    order = np.argsort(-size, kind="stable")
    begin, size = first[:-1][order], size[order]
    total, now = np.zeros(len(order)), None
    active = np.searchsorted(-size, -np.arange(size[0] if len(size) else 0), side="left")
    for t, n in enumerate(active.tolist()):
        now = model.emit[classes[begin[:n] + t]] * (now[:n] @ model.step if t else model.start)
        scale = now.sum(1)
        now /= scale[:, None]
        total[:n] += np.log10(scale)
    out = np.empty(len(order))
    out[order] = total
    return out


def _normalized(counts: np.ndarray, share: np.ndarray) -> Model:
    """Probabilities from expected counts; ``share`` is the prior over classes."""
    k = STATES
    start, moves, emitted = counts[:k], counts[k : k + k * k].reshape(k, k), counts[k + k * k :].reshape(-1, k)
    emit = emitted + 50 * share[:, None]
    return Model((start + 1) / (start + 1).sum(), (moves + 1) / (moves + 1).sum(1, keepdims=True), emit / emit.sum(0))


def train(sequences: DataFrame, share: np.ndarray, passes: int) -> Model:
    """Fit by Baum-Welch, with counts summed over the partitions of one part at a time.

    The texts are dealt into ``PARTS`` parts. After each part its counts are mixed into those
    so far, so the model improves several times in one pass over all texts.
    """
    rng = np.random.default_rng(1)
    emit = share[:, None] * rng.uniform(0.5, 1.5, (len(share), STATES))
    step = np.full((STATES, STATES), 0.1 / (STATES - 1))
    np.fill_diagonal(step, 0.9)
    model, total = Model(np.full(STATES, 1 / STATES), step, emit / emit.sum(0)), 0.0
    for turn in range(PARTS * passes):
        shared = sequences.sparkSession.sparkContext.broadcast(model)

        def count(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            total = 0.0
            for batch in batches:
                size = batch.column("n_tokens").to_numpy()
                part = np.cumsum(size) >> 19
                cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(size)]
                for a, b in zip(cuts, cuts[1:]):
                    if b > a:
                        classes = np.frombuffer(b"".join(x.as_py() for x in batch.column("classes")[a:b]), np.uint16)
                        total = total + expected_counts(classes, np.cumsum(size[a:b]), shared.value)
            if not np.isscalar(total):
                yield pa.record_batch([pa.array([total.tobytes()], pa.binary())], ["counts"])

        part = sequences.where((F.col("part") == turn % PARTS) & ~F.col("held_out")).select("n_tokens", "classes")
        counts = summed_arrays(part.mapInArrow(count, "counts binary"), "counts", np.float64)
        if counts is not None:
            weight = (turn + 1) ** -0.6
            total = (1 - weight) * total + weight * PARTS * counts
            model = _normalized(total, share)
    return model


def score_texts(docs: DataFrame, held_out: Column, passes: int = 1) -> DataFrame:
    """Train on the texts that are not ``held_out`` and give every text's log10 probability.

    Returns one row per input row: ``doc_id``, ``held_out``, ``n_tokens`` (words and one end),
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (add-one unigram
    model) and ``score`` (hidden Markov model). A null text is empty: its end token is scored.
    Repeated rows are scored alike, ids may be null or repeat, and other columns are ignored.
    Without training texts both models know no word.
    """
    docs = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "text")
    words = stored(count_words(docs.where("not held_out")), "word-counts")
    n, v = (x or 0 for x in words.agg(F.sum("c"), F.count("*")).first())
    common = words.where(F.col("c") * COMMON_SHARE >= n).toArrow()
    order = np.argsort(common["word"].to_numpy())
    word, ending, c = (common[x].to_numpy()[order] for x in ("word", "ending", "c"))
    own = c * OWN_CLASSES >= n
    number = np.where(own, np.cumsum(own) - 1, OWN_CLASSES + ending).astype(np.uint16)
    rest = words.where(F.col("c") * OWN_CLASSES < n).groupBy("ending").agg(F.sum(F.col("c") + 1).alias("c")).toArrow()
    # Weight of each class: its words' counts plus one each, and one for all words never seen.
    weight = np.ones(OWN_CLASSES + ENDING_CLASSES)
    weight[: own.sum()] = c[own] + 1
    weight[OWN_CLASSES + rest["ending"].to_numpy()] += rest["c"].to_numpy()
    weight[own.sum() : OWN_CLASSES] = 0
    shared = docs.sparkSession.sparkContext.broadcast((word, c, number, np.log10(np.maximum(weight, 1))))

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word, c, number, log_weight = shared.value
        for batch in chunks(batches):
            hashes, endings, first = _tokens(batch.column("text"))
            found, back = np.unique(hashes, return_inverse=True)
            at = np.minimum(np.searchsorted(word, found), max(len(word) - 1, 0))
            hit = word[at] == found if len(word) else np.zeros(len(found), bool)
            known = hit[back]
            classes = np.where(known, (number[at] if len(word) else at)[back], OWN_CLASSES + endings).astype(np.uint16)
            log_count = np.where(hit, np.log10((c[at] if len(word) else at) + 1.0), 0)[back]
            sums = [np.concatenate([[0], np.cumsum(x)])[first] for x in (known, log_count, log_weight[classes])]
            rare = np.flatnonzero(~known)
            yield pa.record_batch(
                [batch.column("doc_id"), batch.column("held_out"), batch.column("row"), pa.array(np.diff(first))]
                + [pa.array(np.diff(x)) for x in sums]
                + [
                    pa.array([classes[a:b].tobytes() for a, b in zip(first, first[1:])], pa.binary()),
                    pa.ListArray.from_arrays(np.searchsorted(rare, first).astype(np.int32), hashes[rare]),
                ],
                ["doc_id", "held_out", "row", "n_tokens", "n_known", "log_count", "log_weight", "classes", "rare"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    sequences = stored(
        docs.withColumn("row", F.monotonically_increasing_id())
        .mapInArrow(
            classify,
            f"doc_id {kind}, held_out boolean, row long, n_tokens long, n_known long, log_count double, log_weight double, "
            "classes binary, rare array<long>",
        )
        .withColumn("part", F.pmod(F.xxhash64("row"), F.lit(PARTS)).cast("int")),
        "class-sequences",
    )
    model = train(sequences, weight / weight.sum(), passes)
    trained = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = np.concatenate([[0], np.cumsum(batch.column("n_tokens").to_numpy())])
            classes = np.frombuffer(b"".join(x.as_py() for x in batch.column("classes")), np.uint16)
            likelihood = log_likelihoods(classes, first, trained.value)
            yield batch.drop_columns(["classes"]).append_column("likelihood", pa.array(likelihood))

    scored = sequences.drop("rare", "part").mapInArrow(
        score,
        f"doc_id {kind}, held_out boolean, row long, n_tokens long, n_known long, log_count double, log_weight double, likelihood double",
    )
    # Only words too rare for the table in memory are looked up by a join.
    rare = (
        sequences.select("row", F.explode("rare").alias("word"))
        .join(words.select("word", "c"), "word")
        .groupBy("row")
        .agg(F.count("*").alias("more"), F.sum(F.log10(F.col("c") + 1)).alias("more_log"))
    )
    log_count = F.col("log_count") + F.coalesce("more_log", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"),
        (log_count - F.col("n_tokens") * F.lit(float(np.log10(n + v + 1)))).alias("base_score"),
        (F.col("likelihood") + log_count - F.col("log_weight")).alias("score"),
    )
