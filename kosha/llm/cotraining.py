"""Quality scores from two classifiers that teach each other.

One classifier sees only the text, the other only what describes the page. In each round both
score all unlabelled documents, and each passes the ones it is surest of to the other as new
training rows. How sure a view is, and how both views combine, is learned from scores that each
labelled row got from classifiers that had not seen it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kosha.llm.tables import without_ids
from kosha.llm.words import chunks, split_words, window_hashes, word_hashes
from kosha.session import stored

SOURCE_SLOTS = 64
WORD_SLOTS = 256
# Penalties of the text view, with its many weak columns, and of the page view.
RIDGES = (10.0, 1.0)


def text_features(column: pa.Array) -> np.ndarray:
    """What each text says and how it is written, one row per text.

    The first ``WORD_SLOTS`` columns are sums of random signs, one for each distinct word and
    word pair of the text, so that a linear model can weigh words. The others are shares and lengths.
    """
    words = split_words(column, lower=True)
    hashes, n = word_hashes(words), np.diff(words.first)
    text = np.repeat(np.arange(len(n)), n)
    kinds = np.zeros((5, 256))
    kinds[0, list(b"#*$%&|<>")] = 1
    kinds[1, 48:58] = 1
    kinds[2, list(b".,;:!?")] = 1
    kinds[3, 128:] = 1
    kinds[4, 97:123] = 1
    bounds = np.append(words.starts, len(words.data))[words.first]
    size = np.maximum(np.diff(bounds), 1)
    shares = [np.diff(np.concatenate([[0], np.cumsum(k[words.data])])[bounds]) / size for k in kinds]
    single = np.concatenate([[0], np.cumsum(words.ends - words.starts == 1)])[words.first]
    said, distinct = np.zeros((len(n), WORD_SLOTS)), []
    for length in (1, 2, 3):
        runs = window_hashes(hashes, length)
        inside = text[: len(runs)] == text[length - 1 :][: len(runs)]
        own, run = _distinct(text[: len(runs)][inside], runs[inside])
        distinct.append(np.bincount(own, minlength=len(n)) / np.maximum(n - length + 1, 1))
        if length < 3:
            sign = (run >> np.uint64(63)).astype(float) * 2 - 1
            slot = own * WORD_SLOTS + (run % np.uint64(WORD_SLOTS)).astype(np.int64)
            said += np.bincount(slot, sign, said.size).reshape(said.shape)
    written = [*shares, np.log1p(n), size / np.maximum(n, 1) / 10, np.diff(single) / np.maximum(n, 1), *distinct, n == 0]
    return np.column_stack([said / np.sqrt(np.maximum(n, 1))[:, None], *written])


def _distinct(text: np.ndarray, run: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct pairs of a text's number and a hash in it."""
    order = np.lexsort((run, text))
    text, run = text[order], run[order]
    new = np.ones(len(run), bool)
    new[1:] = (run[1:] != run[:-1]) | (text[1:] != text[:-1])
    return text[new], run[new]


def page_features(source: pa.Array, lang: pa.Array, size: pa.Array) -> np.ndarray:
    """Source and language as hashed indicators, and the stated length, one row per page."""
    out = np.zeros((len(source), 2 * SOURCE_SLOTS + 2))
    for k, column in enumerate((source, lang)):
        # One word per row, so that each row has exactly one hash.
        words = split_words(pa.array(["".join(str(x).split()) or "-" for x in column.to_pylist()], pa.string()))
        out[np.arange(len(column)), k * SOURCE_SLOTS + (word_hashes(words) % SOURCE_SLOTS).astype(int)] = 1
    length = np.log1p(np.maximum(size.cast(pa.float64()).fill_null(0).to_numpy(zero_copy_only=False), 0))
    out[:, -2:] = np.stack([length, length**2 / 10], 1)
    return out


class Classifier:
    """Logistic regression on standardised features, with a ridge penalty."""

    def __init__(self, x: np.ndarray, y: np.ndarray, ridge: float = 1.0):
        self.mean, self.scale = x.mean(0), x.std(0) + 1e-6
        x = np.column_stack([np.clip((x - self.mean) / self.scale, -8, 8), np.ones(len(x))])
        self.w = np.zeros(x.shape[1])
        for _ in range(25):
            p = 1 / (1 + np.exp(-np.clip(x @ self.w, -30, 30)))
            hessian = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(self.w))
            change = np.linalg.solve(hessian, x.T @ (y - p) - ridge * self.w)
            self.w += change
            if np.abs(change).max() < 1e-6:
                break

    def logit(self, x: np.ndarray) -> np.ndarray:
        return np.clip((x - self.mean) / self.scale, -8, 8) @ self.w[:-1] + self.w[-1]


Rows = tuple[np.ndarray, np.ndarray]


def _taught(views: list[np.ndarray], y: np.ndarray, more: list[Rows]) -> list[Classifier]:
    """A classifier for each view, from labelled rows and those the other view taught it."""
    return [
        Classifier(np.concatenate([x, x2]), np.concatenate([y, y2]), ridge) for x, (x2, y2), ridge in zip(views, more, RIDGES)
    ]


def _calibrated(views: list[np.ndarray], y: np.ndarray, more: list[Rows]) -> tuple[Classifier, Classifier, Classifier]:
    """From the views' logits to probabilities: for both views together, and for each alone.

    Each half of the labelled rows is scored by classifiers of the other half and the rows
    in ``more``, which the other view taught.
    """
    held = np.arange(len(y)) % 2 == 1
    logits = np.zeros((len(y), len(views)))
    for half in (held, ~held):
        if half.any() and (~half).any():
            models = _taught([x[~half] for x in views], y[~half], more)
            logits[half] = np.stack([m.logit(x[half]) for m, x in zip(models, views)], 1)
    return Classifier(logits, y), *(Classifier(logits[:, k : k + 1], y) for k in range(len(views)))


def _matrix(column: pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def score_quality(
    docs: DataFrame, labels: DataFrame, held_out: Column, rounds: int = 3, max_rows: int = 20_000, sure: float = 0.95
) -> DataFrame:
    """Score every document's quality by co-training on the labels that are not ``held_out``.

    At most ``max_rows`` labelled documents are used, chosen by a hash of their id. In each
    round every unlabelled document is scored, and those that a view is at least ``sure`` of
    teach the other view in this round and all later ones: at most ``max_rows`` in all rounds
    together, again chosen by hash. Returns one row per input row: ``doc_id``, ``held_out``,
    ``text_score``, ``page_score``, ``score`` (all 0 to 1, the last from both views) and
    ``predicted`` (1 from one half on).

    Null texts and null page columns are values like any other. Null labels are not learned
    from. Repeated rows are scored alike, texts may be of any length, and an empty table gives an
    empty one; columns beyond doc_id, text, source, lang and n_chars are ignored. With labels of
    only one kind, scores stay near that kind's rate.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            views = text_features(batch.column("text")), page_features(*(batch.column(c) for c in ("source", "lang", "n_chars")))
            lists = [pa.FixedSizeListArray.from_arrays(v.astype(np.float32).ravel(), v.shape[1]).cast(pa.list_(pa.float32())) for v in views]
            yield pa.record_batch([batch.column("doc_id"), *lists], ["doc_id", "text_view", "page_view"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    seen = stored(
        docs.select("doc_id", "text", "source", "lang", "n_chars").mapInArrow(
            describe, f"doc_id {kind}, text_view array<float>, page_view array<float>"
        ),
        "quality-views",
    )
    usable = labels.where(F.col("quality").isNotNull() & ~F.coalesce(held_out, F.lit(False))).select("doc_id", F.col("quality").cast("int").alias("y"))
    chosen = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    # In the order of ids, so that the two halves for calibration are the same in every run.
    rows = (
        seen.join(F.broadcast(chosen), "doc_id")
        .dropDuplicates(["doc_id"])
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .select("text_view", "page_view", "y")
        .toArrow()
    )
    y = rows["y"].to_numpy().astype(float)
    base = [_matrix(rows[c]) for c in ("text_view", "page_view")]
    if not len(y):
        return seen.select(
            "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), *(F.lit(0.5).alias(c) for c in ("text_score", "page_score", "score")), F.lit(1).alias("predicted")
        )
    context = docs.sparkSession.sparkContext
    unlabelled = without_ids(seen, usable, "doc_id")
    scores = ("text_score", "page_score", "score")

    def scored(rows: DataFrame, more: list[Rows], *kept: str) -> DataFrame:
        """The ``kept`` columns with the probabilities by each view alone and by both."""
        shared = context.broadcast((_taught(base, y, more), _calibrated(base, y, more)))

        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            models, (both, text, page) = shared.value
            for batch in batches:
                if batch.num_rows:
                    views = np.stack([m.logit(_matrix(batch.column(c))) for m, c in zip(models, ("text_view", "page_view"))], 1)
                    for name, m, v in zip(scores, (text, page, both), (views[:, :1], views[:, 1:], views)):
                        batch = batch.append_column(name, pa.array(1 / (1 + np.exp(-np.clip(m.logit(v), -30, 30)))))
                    yield batch.select([*kept, *scores])

        schema = T.StructType([seen.schema[c] for c in kept] + [T.StructField(c, T.DoubleType()) for c in scores])
        return rows.mapInArrow(score, schema)

    more = [(x[:0], y[:0]) for x in base]
    for turn in range(rounds):
        sure_of = [F.abs(F.col(c) - 0.5) >= sure - 0.5 for c in ("text_score", "page_score")]
        found = scored(unlabelled, more, *seen.columns).where(sure_of[0] | sure_of[1])
        new = found.orderBy(F.xxhash64("doc_id", F.lit(turn)), "doc_id").limit(max_rows // rounds).toArrow()
        if not len(new):
            break
        for k, (view, teacher) in enumerate((("text_view", "page_score"), ("page_view", "text_score"))):
            p = new[teacher].to_numpy()
            known = np.abs(p - 0.5) >= sure - 0.5
            more[k] = np.concatenate([more[k][0], _matrix(new[view])[known]]), np.concatenate([more[k][1], (p[known] > 0.5).astype(float)])

    return scored(seen, more, "doc_id").select(
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        "text_score",
        "page_score",
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
