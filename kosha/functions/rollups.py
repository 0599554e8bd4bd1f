"""Aggregate expressions for per-client roll-ups in export order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_non_null(col: str, order: str = "row_seq") -> Column:
    """The value from the row with the smallest ``order`` among rows where ``col`` is set.

    ``min_by`` skips rows whose ordering is NULL, so masking the order where the value is
    NULL yields the first *known* value, column by column. It is a declarative aggregate with
    a partial phase, so a client holding a large share of rows is combined map-side.
    """
    return F.min_by(F.col(col), F.when(F.col(col).isNotNull(), F.col(order)))
