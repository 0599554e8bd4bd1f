"""Numeric column expressions with the report's rounding and missing-value rules.

All helpers return JVM-side ``Column`` expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

INF = float("inf")


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def rnd(col: Column | str, digits: int) -> Column:
    """``x * 10^d`` in double arithmetic, rounded half to even, divided by ``10^d``."""
    scale = F.lit(float(10**digits))
    return F.rint(_c(col) * scale) / scale


def nan_to_null(col: Column | str) -> Column:
    """A floating NaN is a missing value everywhere in this library."""
    return F.nanvl(_c(col), F.lit(None).cast("double"))


def clip_keep_null(col: Column | str, lo: float | None, hi: float | None) -> Column:
    """Clip into ``[lo, hi]``; a NULL stays NULL (``least``/``greatest`` would not)."""
    c = _c(col)
    out = c
    if lo is not None:
        out = F.when(c < lo, F.lit(float(lo))).otherwise(out)
    if hi is not None:
        out = F.when(c > hi, F.lit(float(hi))).otherwise(out)
    return F.when(c.isNull(), F.lit(None).cast("double")).otherwise(out)


def ratio_with_infinity(numer: Column | str, denom: Column | str) -> Column:
    """``numer / denom`` where a zero denominator gives a signed infinity, or NULL for 0/0.

    ANSI division would raise and ``try_divide`` would lose the sign; an explicit branch keeps
    the ratio comparable (infinity passes ``> threshold``).
    """
    n, d = _c(numer), _c(denom)
    at_zero = (
        F.when(n > 0, F.lit(INF))
        .when(n < 0, F.lit(-INF))
        .otherwise(F.lit(None).cast("double"))
    )
    return (
        F.when(n.isNull() | d.isNull(), F.lit(None).cast("double"))
        .when(d == 0, at_zero)
        .otherwise(n.cast("double") / d.cast("double"))
    )


def decimal_sum(col: Column | str, scale: int) -> Column:
    """Exact sum of a column whose values have at most ``scale`` decimals."""
    return F.sum(_c(col).cast(DecimalType(38, scale)))


def round_ratio(numer: Column, denom: Column, numer_scale: int, digits: int) -> Column:
    """Round ``numer / denom`` half to even at ``digits`` places, exactly.

    ``numer`` is a DECIMAL with scale ``numer_scale`` (an exact sum) and ``denom`` a positive
    count. The quotient and remainder are computed on integers, so a mean that lands exactly
    on a tie (e.g. 31.615) is rounded to even instead of by the accident of a binary sum.
    """
    k = max(digits, numer_scale)
    a = (numer * F.lit(10**k)).cast(DecimalType(38, 0))
    b = (denom.cast(DecimalType(38, 0)) * F.lit(10 ** (k - digits))).cast(DecimalType(38, 0))
    mag = F.abs(a)
    q = F.call_function("div", mag, b).cast(DecimalType(38, 0))
    r = (mag - q * b).cast(DecimalType(38, 0))
    up = (r * 2 > b) | ((r * 2 == b) & (F.pmod(q, F.lit(2)) == 1))
    q_rounded = F.when(up, q + 1).otherwise(q).cast("double")
    signed = F.when(a < 0, -q_rounded).otherwise(q_rounded)
    return F.when(denom.isNull() | (denom == 0) | numer.isNull(), F.lit(None).cast("double")).otherwise(
        signed / F.lit(float(10**digits))
    )


def exact_mean_rounded(col: Column | str, scale: int, digits: int = 2) -> Column:
    """Mean of the non-null values, from the exact decimal sum, rounded half to even."""
    c = _c(col)
    return round_ratio(decimal_sum(c, scale), F.count(c), scale, digits)


def exact_sum_rounded(col: Column | str, scale: int, digits: int = 2) -> Column:
    """Exact decimal sum rounded half to even at ``digits`` places, as a double."""
    return round_ratio(decimal_sum(col, scale), F.lit(1), scale, digits)


def exact_mean(col: Column | str, scale: int) -> Column:
    """Unrounded mean: the exact decimal sum converted to double, over the count."""
    c = _c(col)
    return F.try_divide(decimal_sum(c, scale).cast("double"), F.count(c).cast("double"))


def count_if(cond: Column) -> Column:
    """Rows where ``cond`` is true; NULL counts as false."""
    return F.count_if(F.coalesce(cond, F.lit(False)))


def share_pct(cond: Column) -> Column:
    """100 x (rows where ``cond``) / (all rows); rows with NULL inputs stay in the denominator."""
    return F.try_divide(count_if(cond).cast("double"), F.count(F.lit(1)).cast("double")) * F.lit(100.0)
