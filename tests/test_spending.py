"""Spending results do not depend on how drops are cut into batches, and fences are near exact."""

from __future__ import annotations

import bisect
import datetime as dt
from kosha.plans import jobs


def test_fences_are_within_their_rank_error(spark, sf_small):
    amounts = {}
    for r in jobs.history_drop_merge(spark, sf_small).where("date is not null").select("date", "amount").collect():
        amounts.setdefault(r.date, []).append(r.amount)
    fences = {r.date: r for r in jobs.trailing_amount_fence(spark, sf_small).collect()}
    assert set(fences) == set(amounts)
    for day, r in fences.items():
        window = sorted(x for i in range(30) for x in amounts.get(day - dt.timedelta(i), []))
        assert r.window_rows == len(window)
        for p, value in ((0.25, r.q1), (0.75, r.q3)):
            first, last = bisect.bisect_left(window, value), bisect.bisect_right(window, value) - 1
            rank, allowed = p * (len(window) - 1), max(1, 0.01 * len(window))
            assert first <= last and first - allowed <= rank <= last + allowed
        assert r.large_rows == sum(x > r.upper_fence for x in amounts[day])
