"""Exact and approximate quantiles that scale past one task's memory.

Spark's exact ``percentile`` aggregate merges every distinct value into a single task, which
does not survive a table of billions of distinct amounts. ``exact_quantiles`` finds the exact
order statistics in the same few steps at every size:

1. one scan brackets each wanted rank between two data values with ``percentile_approx``;
2. one scan counts the rows below and up to the end of each bracket. A bracket that turns out
   not to hold its rank is opened to all values;
3. the values inside the brackets are counted and partitioned by range. The row counts of the
   partitions tell which one holds a rank, and only that one is ranked.

The result is linearly interpolated exactly like ``quantile_cont``: ``x_floor(h) +
(h - floor(h)) * (x_ceil(h) - x_floor(h))`` for ``h = p (n - 1)``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kosha.session import stored


class Bracket(NamedTuple):
    """The values ``lo`` to ``hi`` of a column, which hold the ranks around ``h``."""

    column: str
    p: float
    h: float
    lo: float
    hi: float
    below: int = 0

    def inside(self) -> Column:
        return F.col(self.column).between(self.lo, self.hi)

    def ranks(self) -> tuple[int, int]:
        return math.floor(self.h), math.ceil(self.h)


def _double(column: str) -> Column:
    """The column as a double, with NaN read as missing."""
    return F.nanvl(F.col(column).cast("double"), F.lit(None).cast("double"))


def exact_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float], accuracy: int = 10000) -> DataFrame:
    """Exact interpolated quantiles of each column over its non-null values.

    Returns ``(column_name, p, n, value)`` with one row per column and probability; ``value``
    is NULL for a column without values. ``df`` is scanned three times, so a costly one should
    be stored first.
    """
    values = df.select(*[_double(c).alias(c) for c in columns])
    eps = 2.0 / accuracy
    sides = [min(1.0, max(0.0, q)) for p in probs for q in (p - eps, p + eps)]
    stats = values.agg(
        *[F.struct(F.count(c).alias("n"), F.percentile_approx(c, sides, accuracy).alias("q")).alias(c) for c in columns]
    ).first()
    brackets = [
        Bracket(c, p, p * (stats[c].n - 1), *stats[c].q[2 * j : 2 * j + 2])
        for c in columns
        for j, p in enumerate(probs)
        if stats[c].n
    ]
    found = _interpolated(values, _checked(values, brackets)) if brackets else {}
    rows = [(c, float(p), stats[c].n, found.get((c, p))) for c in columns for p in probs]
    return df.sparkSession.createDataFrame(rows, "column_name string, p double, n long, value double")


def _checked(values: DataFrame, brackets: list[Bracket]) -> list[Bracket]:
    """Brackets with the number of rows below them, each certain to hold its ranks."""
    counts = values.agg(
        *[F.struct(F.count_if(F.col(b.column) < b.lo), F.count_if(F.col(b.column) <= b.hi)).alias(str(i)) for i, b in enumerate(brackets)]
    ).first()
    checked = []
    for b, (below, up_to) in zip(brackets, counts):
        first, last = b.ranks()
        holds = below <= first and last < up_to
        checked.append(b._replace(below=below) if holds else b._replace(lo=-math.inf, hi=math.inf))
    return checked


def _interpolated(values: DataFrame, brackets: list[Bracket]) -> dict[tuple[str, float], float]:
    """The quantile of each bracket, by column and probability."""
    spark = values.sparkSession
    hits = [F.when(b.inside(), F.struct(F.lit(i).alias("bracket"), F.col(b.column).alias("value"))) for i, b in enumerate(brackets)]
    counted = stored(
        values.select(F.inline(F.array_compact(F.array(*hits))))
        .groupBy("bracket", "value")
        .agg(F.count("*").alias("c"))
        .repartitionByRange("bracket", "value")
        .withColumn("part", F.spark_partition_id()),
        "quantile-brackets",
    )
    # One row per bracket and partition, whatever the number of values.
    sizes = counted.groupBy("bracket", "part").agg(F.sum("c").alias("c")).orderBy("bracket", "part").collect()
    before = [b.below for b in brackets]
    wanted = []
    for bracket, part, c in sizes:
        for k in set(brackets[bracket].ranks()):
            if before[bracket] <= k < before[bracket] + c:
                wanted.append((bracket, part, k, k - before[bracket]))
        before[bracket] += c
    ranks = F.broadcast(spark.createDataFrame(wanted, "bracket int, part int, k long, rank long"))
    up_to = F.sum("c").over(Window.partitionBy("bracket", "part").orderBy("value"))
    at = (
        counted.join(ranks, ["bracket", "part"], "left_semi")
        .withColumn("up_to", up_to)
        .join(ranks, ["bracket", "part"])
        .where("rank < up_to and rank >= up_to - c")
    )
    value = {(r.bracket, r.k): r.value for r in at.select("bracket", "k", "value").collect()}
    out = {}
    for i, b in enumerate(brackets):
        low, high = (value[i, k] for k in b.ranks())
        out[b.column, b.p] = low + (b.h - math.floor(b.h)) * (high - low)
    return out


def approx_quantiles(df: DataFrame, column: str, probs: Sequence[float], accuracy: int = 10000) -> DataFrame:
    """One row with ``value`` = array of approximate quantiles; rank error at most n / accuracy.

    Each returned value is an actual data value (Greenwald-Khanna summary, merged map-side).
    """
    return df.agg(F.percentile_approx(_double(column), list(probs), accuracy).alias("value"))
