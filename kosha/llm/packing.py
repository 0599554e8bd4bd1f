"""Packing of tokenized documents into training sequences of fixed capacity.

The best-fit plan is made over the histogram of lengths, never over documents: documents of
one length are interchangeable. Each then takes the planned slot that has its rank.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from kosha.llm.encoding import encoder, lower_words
from kosha.llm.words import chunks
from kosha.session import stored

RANK_BUCKETS = 256


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Encode each text, add ``end_id``, and cut only what is longer than ``capacity``.

    The tokenizer must drop white space and case, so that words can be encoded by themselves. Returns
    ``doc_id``, ``piece`` (from 0), ``start``, ``length`` and ``ids_crc32``, the checksum of
    the piece's ids as little-endian unsigned 32-bit numbers.
    """
    definition = Path(tokenizer).read_text(encoding="utf-8")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = encoder(definition)
        for batch in chunks(batches):
            words = lower_words(batch.column("text"))
            begin, count = known.lookup(words)
            total = np.concatenate([[0], np.cumsum(count)])
            ids = known.ids[np.repeat(begin - total[:-1], count) + np.arange(total[-1])]
            rows = []
            bounds = total[words.first].tolist()
            for doc, (a, b) in enumerate(zip(bounds, bounds[1:])):
                own = np.append(ids[a:b], np.uint32(end_id)).astype("<u4")
                for k, start in enumerate(range(0, len(own), capacity)):
                    piece = own[start : start + capacity]
                    rows.append((doc, k, start, len(piece), zlib.crc32(piece.tobytes())))
            doc, *rest = (pa.array(x) for x in zip(*rows))
            yield pa.record_batch(
                [batch.column("doc_id").take(doc), rest[0].cast(pa.int32()), *rest[1:]],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        encode, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long"
    )


def plan_slots(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best fit, longest first, over how many pieces have each length.

    Equally filled sequences are kept as ranges of numbers, so the work depends on the number
    of distinct lengths and not on the number of pieces. Returns rows (length, from_rank,
    to_rank, first_sequence, per_sequence, offset): the piece of that length with rank r goes
    to sequence ``first_sequence + (r - from_rank) // per_sequence``.
    """
    plan, opened = [], 0
    free: list[tuple[int, int, int]] = []  # room left, first sequence, number of sequences
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(free, (length,))
            fitting = at < len(free)
            room, first, size = free.pop(at) if fitting else (capacity, opened, left)
            each = min(room // length, left)
            used = min(size, left // each)
            plan.append((length, rank, rank + used * each, first, each, capacity - room))
            if fitting:
                if size > used:
                    insort(free, (room, first + used, size - used))
            else:
                opened += used
            if room > each * length:
                insort(free, (room - each * length, first, used))
            rank, left = rank + used * each, left - used * each
    return plan


def pack(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Place every document's tokens into as few sequences as best fit finds.

    Returns the columns of ``token_pieces`` with ``sequence_id`` and ``offset``: the pieces of
    a sequence follow each other without gaps from offset 0. A null or empty text is the end
    token alone. Repeated rows and ids are packed each by itself; other columns are ignored;
    an empty table gives an empty result.
    """
    pieces = stored(token_pieces(docs, tokenizer, capacity, end_id), "token-pieces")
    # Rank within length in two steps, so that a very common length is spread over tasks.
    bucketed = pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(RANK_BUCKETS)))
    sizes = stored(bucketed.groupBy("length", "bucket").agg(F.count("*").alias("n")), "length-counts")
    before = sizes.select(
        "length", "bucket", (F.sum("n").over(W.partitionBy("length").orderBy("bucket")) - F.col("n")).alias("before")
    )
    ranked = (
        bucketed.withColumn("nth", F.row_number().over(W.partitionBy("length", "bucket").orderBy("doc_id", "piece")))
        .join(before, ["length", "bucket"])
        .withColumn("rank", F.col("before") + F.col("nth") - 1)
    )
    counts = {r.length: r.n for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = docs.sparkSession.createDataFrame(
        plan_slots(counts, capacity),
        "length long, from_rank long, to_rank long, first_sequence long, per_sequence long, base long",
    )
    step = F.col("rank") - F.col("from_rank")
    # The plan has a few rows for each distinct length, at most ``capacity`` of them.
    return (
        ranked.join(F.broadcast(plan), "length")
        .where("rank >= from_rank and rank < to_rank")
        .select(
            *pieces.columns,
            (F.col("first_sequence") + F.expr("(rank - from_rank) div per_sequence")).alias("sequence_id"),
            (F.col("base") + step % F.col("per_sequence") * F.col("length")).alias("offset"),
        )
    )
