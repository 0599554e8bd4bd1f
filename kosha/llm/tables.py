"""Cheap pre-filters by id, sums of arrays over partitions, and tokenizer files."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITMAP_WORDS = 1 << 17


def _slot(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BITMAP_WORDS * 64))


def mark_likely(rows: DataFrame, ids: DataFrame, key: str, flag: str) -> DataFrame:
    """Add a boolean ``flag``: false only where ``key`` is certainly not among ``ids``.

    The ids become a bitmap of fixed size (at most 131,072 rows of 64 bits, whatever the
    table), which is broadcast. Wide rows that no later join needs then stay where they are.
    An exact join has to follow for the rows marked true.
    """
    bits = ids.select(_slot(F.col(key)).alias("s")).groupBy(F.expr("s div 64").alias("_word")).agg(
        F.expr("bit_or(shiftleft(1L, cast(s % 64 as int)))").alias("_bits")
    )
    hit = F.expr("shiftright(_bits, cast(_slot % 64 as int)) & 1") == 1
    return (
        rows.withColumn("_slot", _slot(F.col(key)))
        .withColumn("_word", F.expr("_slot div 64"))
        .join(F.broadcast(bits), "_word", "left")
        .withColumn(flag, F.coalesce(hit, F.lit(False)))
        .drop("_slot", "_word", "_bits")
    )


def without_ids(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` is not among ``ids``; only rows that may be are shuffled."""
    marked = mark_likely(rows, ids, key, "_listed")
    doubtful = marked.where("_listed").join(ids.select(key), key, "left_anti")
    return marked.where("not _listed").unionByName(doubtful).select(rows.columns)


def summed_arrays(df: DataFrame, column: str, dtype: type) -> np.ndarray | None:
    """Add up equally long arrays stored as bytes, one per row, in a tree of tasks.

    Only a few partial sums reach the driver, each of the arrays' fixed length.
    """
    parts = df.where(F.col(column).isNotNull()).select(column).rdd.map(lambda r: np.frombuffer(r[0], dtype))
    add = lambda a, b: b if a is None else a if b is None else a + b
    return parts.treeAggregate(None, add, add, depth=2)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder`` or the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


