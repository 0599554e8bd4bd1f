"""Month-end figures on hand-built rows: replaced rows, months that vanish, and no rows at all."""

from __future__ import annotations

import datetime as dt

from kosha.streaming.revisions import monthly_trend_revisions

SCHEMA = "row_seq long, transaction_id long, date date, amount double, loaded_at timestamp_ntz"


def test_rows_that_are_replaced_leave_the_figures(spark):
    may, june, july = (dt.date(2025, m, 1) for m in (5, 6, 7))
    rows = [
        (5, 1, may, 10.0, dt.datetime(2025, 5, 9)),
        (6, None, may, 2.0, dt.datetime(2025, 5, 9)),  # a row without an id has a value but is not counted
        (3, 1, june, 4.0, dt.datetime(2025, 6, 2)),  # exported before row 5, loaded later
        (1, None, may, -1.0, dt.datetime(2025, 7, 31, 23, 59)),  # an invalid amount takes the place of row 6
    ]
    got = {tuple(r) for r in monthly_trend_revisions(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {
        (may, may, 1, 12.0, None),
        (june, may, 0, 2.0, -10.0),
        (june, june, 1, 4.0, None),
        (july, june, 1, 4.0, 0.0),
    }


def test_no_rows(spark):
    assert monthly_trend_revisions(spark.createDataFrame([], SCHEMA)).collect() == []
