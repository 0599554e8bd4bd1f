"""Merchant bundles and city lookalikes against plain enumeration of all sets and pairs."""

from __future__ import annotations

import itertools
import math

import pytest

from kosha.operators.merchants import city_lookalikes, merchant_bundles
from kosha.plans import jobs


def test_bundles_equal_counting_all_sets(spark, sf_small):
    clean = jobs.clean_history(spark, sf_small).select("client_id", "merchant_id")
    baskets = {}
    for client, merchant in clean.dropna().collect():
        baskets.setdefault(client, set()).add(merchant)
    n = len(baskets)
    share = lambda s: sum(s <= b for b in baskets.values()) / n
    single = {m: share({m}) for m in set().union(*baskets.values())}
    single = {m: p for m, p in single.items() if 100 * p * n >= n}
    want, level = {}, [frozenset([m]) for m in single]
    while level:
        level = [s for s in {a | {m} for a in level for m in single if m not in a} if 100 * round(share(s) * n) >= n]
        want |= {tuple(sorted(s)): (round(share(s) * n), pytest.approx(share(s) / math.prod(single[m] for m in s))) for s in level}
    got = {tuple(r.merchants): (r.clients, r.lift) for r in merchant_bundles(clean.unionByName(clean)).collect()}
    assert want and got == want
    assert merchant_bundles(clean.limit(0)).collect() == []


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_lookalikes_equal_comparing_all_pairs(spark):
    # Made-up names, short ones included; two spellings of one city count as one.
    names = ["a", "ab", "xyz", "Pune", "PUNE ", "Punne", "Bombay", "Mumbai", "Navi Mumbai", "Jaipur", "Raipur", "Udaipur", "मुंबई", "मुबई", "Thiruvananthapuram", "Tiruvanantapuram", "Tirvanantapurm"]
    rows = [(c, None if i == 2 else "mh" if i % 2 else " MH ") for i, c in enumerate(names) for _ in range(3 + i % 4)]
    got = city_lookalikes(spark.createDataFrame(rows + [(None, "MH")], "merchant_city string, merchant_state string")).collect()
    count = {n: 3 + i % 4 for i, n in enumerate(names)}
    count["Pune"] += count.pop("PUNE ")
    want = {}
    for a, b in itertools.combinations(count, 2):
        d = edits(a.strip().lower(), b.strip().lower())
        if d <= 3:
            rare, common = sorted((a, b), reverse=True) if count[a] == count[b] else sorted((a, b), key=count.get)
            want[rare, common] = (d, count[rare], count[common], None if "xyz" in (a, b) else True)
    assert {(r.rare_city, r.common_city): tuple(r)[2:] for r in got} == want
