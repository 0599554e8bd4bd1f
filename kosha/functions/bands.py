"""Right-closed binning into labelled bands, plus the band order for sorting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kosha.config import Band


def band(col: Column | str, spec: Band) -> Column:
    """Label of the bin ``edge[i] < x <= edge[i+1]``; NULL for NULL, the lowest edge or outside.

    A ``when`` chain rather than ``Bucketizer``: the latter is left-closed.
    """
    c = F.col(col) if isinstance(col, str) else col
    expr = None
    for lo, hi, label in zip(spec.edges[:-1], spec.edges[1:], spec.labels):
        cond = (c > F.lit(lo)) & (c <= F.lit(hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def band_rank(col: Column | str, spec: Band) -> Column:
    """1-based position of a label in its band order (0 for anything else)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.array_position(F.array(*[F.lit(x) for x in spec.labels]), c)
