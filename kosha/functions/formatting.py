"""Text formats of the published KPI and summary values.

``format_number`` formats the exact binary value of a double with half-to-even rounding, which
is how the dashboard's figures are defined; ``format_string('%.1f')`` rounds ties differently.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def grouped_int(col: Column) -> Column:
    """``1,234``: rounded to a whole number, thousands separated by commas."""
    return F.format_number(col, 0)


def rupees(col: Column) -> Column:
    """``Rs 1,234``."""
    return F.concat(F.lit("Rs "), F.format_number(col, 0))


def one_decimal(col: Column) -> Column:
    """``1234.5``: one decimal, no thousands separator."""
    return F.regexp_replace(F.format_number(col, 1), ",", "")


def percent(col: Column) -> Column:
    """``12.3%``."""
    return F.concat(one_decimal(col), F.lit("%"))


def out_of_100(col: Column) -> Column:
    """``12.3 / 100``."""
    return F.concat(one_decimal(col), F.lit(" / 100"))


def plain_int(col: Column) -> Column:
    """``1234``: no separator."""
    return col.cast("long").cast("string")


def shortest_decimal_2dp(col: Column) -> Column:
    """A value already rounded to 2 places, written as the shortest decimal that reads back.

    ``3082.5`` not ``3082.50``, ``703.12``, and ``12.0`` for a whole number. Going through
    ``DECIMAL(38, 2)`` avoids the exponent form that a double-to-string cast uses for 1e7+.
    """
    text = col.cast("decimal(38,2)").cast("string")
    return F.regexp_replace(text, r"(\.\d)0$", "$1")
