"""Builders for the DuckDB oracle SQL that tests compare the Spark jobs with.

The oracle SQL states what a job returns in plain set terms. Bands and exact rounding are
generated from the same ``Band`` specs and rules as the Spark code, so both sides share
parameters rather than two hand-typed copies.
"""

from __future__ import annotations

from kosha.config import Band


def band_sql(expr: str, spec: Band) -> str:
    """``CASE`` for the right-closed band ``edge[i] < x <= edge[i+1]``."""
    arms = " ".join(
        f"WHEN {expr} > {lo} AND {expr} <= {hi} THEN '{label}'"
        for lo, hi, label in zip(spec.edges[:-1], spec.edges[1:], spec.labels)
    )
    return f"CASE {arms} END"


def band_order_sql(expr: str, spec: Band) -> str:
    labels = ", ".join(f"'{x}'" for x in spec.labels)
    return f"list_position([{labels}], {expr})"


def exact_mean_rounded_sql(expr: str, scale: int, digits: int = 2) -> str:
    """Mean of non-null values from an exact decimal sum, rounded half to even (non-negative sums)."""
    k = max(digits, scale)
    a = f"CAST(sum(CAST({expr} AS DECIMAL(38,{scale}))) * {10 ** k} AS HUGEINT)"
    b = f"(count({expr}) * {10 ** (k - digits)})"
    q = f"({a} // {b})"
    r = f"({a} - {q} * {b})"
    up = f"CASE WHEN 2 * {r} > {b} OR (2 * {r} = {b} AND {q} % 2 = 1) THEN 1 ELSE 0 END"
    return f"(CASE WHEN count({expr}) = 0 THEN NULL ELSE CAST({q} + {up} AS DOUBLE) / {10 ** digits} END)"


def exact_mean_sql(expr: str, scale: int) -> str:
    """Unrounded mean: the exact decimal sum as a double over the count."""
    return f"(CAST(sum(CAST({expr} AS DECIMAL(38,{scale}))) AS DOUBLE) / count({expr}))"


def rnd_sql(expr: str, digits: int) -> str:
    return f"(round_even(({expr}) * {10 ** digits}, 0) / {10 ** digits})"
