"""The report over all feeds, and the stress forecast, against separate calculations."""

from __future__ import annotations

import os
from collections import Counter
from kosha.operators.quality import dedup_keep_first
from kosha.plans import intake, jobs
from kosha.sources import tables


def test_intake_accounts_for_every_row(spark, sf_small, scratch):
    landed = jobs.landing_csv_ingest(spark, sf_small, scratch)
    quarantined = jobs.landing_quarantine(spark, sf_small, scratch)
    feeds = {
        "history": tables.history(spark, sf_small).orderBy("row_seq"),
        "drops": tables.drops(spark, sf_small).orderBy("row_seq"),
        "landing": landed.orderBy("file_name", "line_no"),
    }
    seen, expected = set(), {}
    for source, rows in feeds.items():
        count = expected[source] = Counter()
        for r in rows.select("transaction_id", "amount").collect():
            kind = "repeated_ids" if r.transaction_id in seen else "clean_rows" if (r.amount or 0) > 0 else "invalid_amounts"
            seen.add(r.transaction_id)
            count[kind] += 1
            count["clean_value"] += r.amount if kind == "clean_rows" else 0
    expected["landing"]["quarantined_rows"] = quarantined.count()

    rows = intake.all_feeds(*feeds.values())
    assert rows.select("row_seq").distinct().count() == rows.count()
    got = intake.reconcile(rows, dedup_keep_first(rows), quarantined).collect()
    assert {r.source for r in got} == set(feeds)
    for r in got:
        want = expected[r.source]
        parts = ("quarantined_rows", "repeated_ids", "invalid_amounts", "clean_rows")
        assert [r[c] for c in parts] == [want[c] for c in parts]
        assert r.raw_rows == sum(want[c] for c in parts) and abs(r.clean_value - want["clean_value"]) < 0.01
