"""The repair of conversations against a search over all edits, for several chunk sizes.

All turns are made up for these tests.
"""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from kosha.llm.conversation_repair import repair, summarize

SCHEMA = "conv_id long, turn int, role string, text string, id string, whole int"
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}


def cheapest(rows):
    """The first of the cheapest edit sequences, by a shortest-path search."""
    faults, seen = [], set()
    for role, text in rows:
        marks = re.findall("[^\x20\x09-\x0d]", text)
        faults.append("blank" if not marks else "duplicate" if (role, text) in seen else "" if marks[-1] in ".!?" else "truncated")
        seen.add((role, text))
    queue, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, state, out = heapq.heappop(queue)
        if (i, state) in done:
            continue
        done.add((i, state))
        if i == len(rows) and state in ("", "a"):
            return faults, cost, audit, list(out)
        new = [r for r in ("user", "assistant") if r[0] in NEXT[state]]
        steps = [(3, "I", i, r[0], (r, "")) for r in new]
        if i < len(rows):
            role, text = rows[i]
            steps.append((4, "D", i + 1, state, None))
            if faults[i] in ("", "truncated"):
                extra = 3 * (faults[i] == "truncated")
                steps += [(3 + extra, "R", i + 1, r[0], (r, text)) for r in new]
                if role and role[0] in NEXT[state]:
                    steps.append((extra, "K", i + 1, role[0], (role, text)))
        for price, letter, j, to, row in steps:
            heapq.heappush(queue, (cost + price, audit + letter, j, to, out + ((row,) if row else ())))


@pytest.fixture(scope="module")
def turns():
    rng = random.Random(3)
    texts = ["Yes.", "No", "", " \n", "Why?", "so it is!", "a:b", None, "x\ny."]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "User", None, ""]
    rows = [(c if c else None, t, rng.choice(roles), f"{rng.choice(texts) or ''}{rng.choice(['', t])}" if rng.random() < 0.8 else rng.choice(texts)) for c in range(30) for t in range(rng.randint(1, 12))]
    rows = [(c, None if rng.random() < 0.05 else t + (t > 6), r, x) for c, t, r, x in rows]
    rows += rng.choices(rows, k=20)
    rows += [(99, t, ("user", "assistant")[t % 2], f"long {t}.") for t in range(200) if t % 17]
    return rows


@pytest.mark.parametrize("chunk_turns", [10_000, 7, 1])
def test_equals_search_over_all_edits(spark, turns, chunk_turns):
    conversations = {}
    for c, t, role, text in turns:
        conversations.setdefault(c, []).append((t is not None, t or 0, role or "", text or ""))
    table = spark.createDataFrame([(*r, "x", 1) for r in turns], SCHEMA).repartition(3)
    repairs = repair(table, chunk_turns).cache()
    got = {r.conv_id: r for r in summarize(repairs).collect()}
    chunks = {}
    for r in repairs.orderBy("id").collect():
        chunks.setdefault(r.conv_id, []).extend((x.role, x.text) for x in r.repaired)
    assert set(got) == set(conversations)
    for c, rows in conversations.items():
        said = lambda r: hashlib.md5(f"{len(r[2])}:{r[2]}{r[3]}".encode()).hexdigest()
        rows.sort(key=lambda r: (*r[:3], said(r)))
        faults, cost, audit, out = cheapest([r[2:] for r in rows])
        pairs = [a[2][:1] + b[2][:1] for a, b in zip(rows, rows[1:])]
        numbers = [r[1] for r in rows if r[0]]
        want = {f: faults.count(f) for f in ("blank", "duplicate", "truncated")} | {
            "gaps": max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0,
            "illegal": sum(p not in ("su", "ua", "au") for p in pairs),
            "cost": cost,
            "audit": audit,
            "repaired_sha256": hashlib.sha256("\n".join(f"{r}:{x}" for r, x in out).encode()).hexdigest(),
        }
        assert {k: got[c][k] for k in want} == want, c
        assert chunks[c] == out


def test_no_turns_and_very_long_texts(spark):
    table = spark.createDataFrame([(1, 0, "user", "é " * 3_000_000 + "?"), (1, 1, "assistant", "ok"), (1, 2, "user", "ok.")], SCHEMA.split(", id")[0])
    (row,) = summarize(repair(table)).collect()
    assert (row.truncated, row.cost, row.audit) == (1, 6, "KKKI")
    assert summarize(repair(table.limit(0))).collect() == []
