"""Operators on small hand-built rows, including the odd cases: ties, edges, NULLs, zero income.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from kosha.config import ReportConfig
from kosha.functions.numeric import exact_mean_rounded, rnd
from kosha.functions import quantiles
from kosha.functions.quantiles import exact_quantiles
from kosha.operators import anomalies, approx, features, profiling, quality, reports
from kosha.sources.schema import TRANSACTION_SCHEMA

# Made-up transactions covering dedup order, non-positive and NULL amounts, NULL ids, band
# edges, zero income and a future date. Columns follow TRANSACTION_SCHEMA.
_EDGE_ROWS = [
    # row_seq, txn, client, card, date, amount, chip, merchant, city, state, pin, mcc, channel,
    # age, gender, income, debt, credit, cards, note, loaded_at
    (1, 1, 1, 10, "2024-01-06", 1000.0, "Yes", 5, "Pune", "MH", "411001", 5411, "pos", 25, "Male", 300000.0, 150000.0, 580, 1, None),
    (2, 1, 2, 10, "2024-01-07", 900.0, "No", 5, "Surat", "GJ", "395001", 5411, "pos", 33, "Male", 500000.0, 0.0, 700, 2, None),
    (3, 2, 2, 10, "2024-01-08", -5.0, "No", 5, "Surat", "GJ", "395001", 5411, "pos", 33, "Male", 500000.0, 0.0, 700, 2, None),
    (4, 2, 2, 10, "2024-01-09", 700.0, "No", 5, "Surat", "GJ", "395001", 5411, "pos", 33, "Male", 500000.0, 0.0, 700, 2, None),
    (5, 3, 3, 10, "2024-02-01", 2000.0, "No", 5, None, "GJ", "395001", 5411, "pos", 18, "Female", 240000.0, 120000.0, 300, 0, None),
    (6, 4, 3, 10, "2024-02-02", 20000.0, "Yes", 5, "Surat", "GJ", "395001", 5411, "pos", 18, "Female", 240000.0, 120000.0, 300, 0, None),
    (7, 5, 4, 10, "2024-03-31", 1500.0, "Maybe", 5, "Jaipur", "RJ", "302001", 5411, "pos", 65, "Other", 3000000.0, 0.0, 900, 5, None),
    (8, 6, 5, 10, "2024-04-01", 500.0, "Yes", 5, "Jaipur", "RJ", "302001", 5411, "pos", 66, "Male", 600000.0, 240000.0, 740, 3, None),
    (9, 7, 6, 10, "2030-01-01", 800.0, "No", 5, "Pune", "MH", "411001", 5411, "pos", 40, "Female", 399999.0, 160001.0, 669, 2, None),
    (10, 8, 7, 10, "2024-04-02", 1200.0, "Yes", 5, "Pune", "MH", "411001", 5411, "pos", 30, "Male", 0.0, 5000.0, 950, 1, None),
    (11, 9, 8, 10, "2024-04-03", None, "Yes", 5, "Pune", "MH", "411001", 5411, "pos", 45, "Male", 700000.0, 0.0, 800, 1, None),
    (12, 10, 9, 10, "2024-04-04", 600.0, "No", 5, "Surat", "GJ", "395001", 5411, "pos", 50, "Female", None, 1000.0, 700, 2, None),
    (13, None, 10, 10, "2024-04-05", 650.0, "Yes", 5, "Surat", "GJ", "395001", 5411, "pos", 35, "Female", 1000000.0, 50000.0, 800, 4, None),
    (14, None, 10, 10, "2024-04-06", 660.0, "Yes", 5, "Surat", "GJ", "395001", 5411, "pos", 35, "Female", 1000000.0, 50000.0, 800, 4, None),
    (15, 11, 11, 10, "2024-04-07", 0.0, "No", 5, "Pune", "MH", "411001", 5411, "pos", 55, "Male", 800000.0, 0.0, 750, 2, None),
]


@pytest.fixture
def edge_raw(spark):
    rows = [
        r[:4] + (dt.date.fromisoformat(r[4]),) + r[5:] + (dt.datetime(2024, 5, 1, 8, 0, 0),)
        for r in _EDGE_ROWS
    ]
    return spark.createDataFrame(rows, TRANSACTION_SCHEMA)


def test_clean_keeps_first_row_per_id_then_positive(edge_raw):
    kept = sorted(r.row_seq for r in quality.clean_transactions(edge_raw).collect())
    # 2 and 4 repeat an id, 14 repeats the NULL id; 3 (first of id 2) and 15 are not
    # positive, 11 has no amount. Id 2 vanishes although its later row 4 is valid.
    assert kept == [1, 5, 6, 7, 8, 9, 10, 12, 13]


def test_clean_is_idempotent(edge_raw):
    once = quality.clean_transactions(edge_raw)
    twice = quality.clean_transactions(once)
    assert sorted(once.collect()) == sorted(twice.collect())


def test_quality_report_rows(edge_raw):
    cfg = ReportConfig(as_of=dt.datetime(2025, 1, 1))
    got = [tuple(r) for r in quality.quality_report(edge_raw, cfg).orderBy("position").collect()]
    assert got == [
        (1, "duplicate_ids", "REMOVED", 3),
        (2, "non_positive_amounts", "REMOVED", 2),
        (3, "null_amounts", "REMOVED", 1),
        (4, "invalid_credit_scores", "FLAGGED", 1),
        (5, "future_dated", "FOUND", 1),
        (6, "null_cells", "NEEDS ATTENTION", 12),
        (7, "rows_removed", "REMOVED", 6),
        (8, "rows_remaining", "KEPT", 9),
    ]


def test_features_on_edge_rows(edge_raw):
    clean = quality.clean_transactions(edge_raw)
    fence = anomalies.upper_fence_value(clean)
    assert fence == pytest.approx(2775.0)
    enriched = features.enrich(clean, fence)
    got = {r.row_seq: r for r in enriched.collect()}
    expect = {
        1: ("18-25", "Low (<3L)", "Poor", 0.5, 55.25, "Needs Attention", 21000.0, "High (15-30K)", True),
        5: (None, "Low (<3L)", None, 0.5, 31.61, "At Risk", 15600.0, "High (15-30K)", True),
        6: (None, "Low (<3L)", None, 0.5, 31.61, "At Risk", 0.0, None, True),
        7: ("56-65", "High (>15L)", "Excellent", 0.0, 100.0, "Healthy", 248500.0, "Premium (>30K)", False),
        8: ("65+", "Lower-Mid (3-6L)", "Good", 0.4, 72.51, "Stable", 44700.0, "Premium (>30K)", False),
        9: ("36-45", "Lower-Mid (3-6L)", "Fair", 0.4, 66.05, "Stable", 29333.23, "High (15-30K)", False),
        10: ("26-35", None, None, float("inf"), 54.17, "Needs Attention", 0.0, None, False),
        12: ("46-55", None, "Good", None, None, None, None, None, False),
        13: ("26-35", "Mid (6-10L)", "Very Good", 0.05, 88.69, "Healthy", 81683.33, "Premium (>30K)", False),
    }
    for seq, want in expect.items():
        r = got[seq]
        have = (
            r.age_group,
            r.income_segment,
            r.credit_category,
            r.debt_to_income,
            r.financial_health_score,
            r.health_tier,
            r.savings_capacity,
            r.savings_segment,
            r.financial_stress_flag,
        )
        assert have == want, seq
    assert got[7].payment_method is None
    assert got[6].txn_anomaly == "Unusually Large"
    assert sum(r.txn_anomaly == "Unusually Large" for r in got.values()) == 1


def test_alerts_use_first_non_null_city(edge_raw):
    clean = quality.clean_transactions(edge_raw)
    enriched = features.enrich(clean, anomalies.upper_fence_value(clean))
    alerts = anomalies.at_risk_alerts(enriched).collect()
    assert [r.client_id for r in alerts] == [3, 1]
    assert alerts[0].city == "Surat"


def test_city_table_drops_null_city_and_counts_ids(edge_raw):
    clean = quality.clean_transactions(edge_raw)
    enriched = features.enrich(clean, anomalies.upper_fence_value(clean))
    rows = {r.merchant_city: r for r in reports.city_performance(enriched).collect()}
    assert None not in rows
    # Surat holds rows 6, 12 and 13; row 13 has a NULL transaction id.
    assert rows["Surat"].transactions == 2


@pytest.mark.parametrize(
    "x,want",
    [(0.125, 0.12), (0.545, 0.55), (1.005, 1.0), (1.015, 1.01), (2.665, 2.66), (2.675, 2.68)],
)
def test_rnd_rounds_the_binary_value_half_even(spark, x, want):
    got = spark.range(1).select(rnd(F.lit(x), 2).alias("v")).first().v
    assert got == want


def test_exact_mean_rounds_ties_to_even(spark):
    # The exact means are 31.615 (a tie, to even: 31.62) and 0.125 (a tie, to even: 0.12).
    df = spark.createDataFrame([("a", 31.61), ("a", 31.62), ("b", 0.12), ("b", 0.13)], "k string, v double")
    got = dict(df.groupBy("k").agg(exact_mean_rounded("v", 2, 2).alias("m")).collect())
    assert got == {"a": 31.62, "b": 0.12}


def test_exact_quantiles_small(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "amount double")
    q = {r.p: r.value for r in exact_quantiles(df, ["amount"], [0.25, 0.75]).collect()}
    assert q == {0.25: 1.75, 0.75: 4.75}
    fence = anomalies.amount_iqr_fence(df).first()
    assert fence.upper_fence == 9.25


def test_exact_quantiles_survive_a_bracket_without_its_rank(spark):
    df = spark.range(1001).select(F.col("id").cast("double").alias("x"))
    missed = quantiles.Bracket("x", 0.5, 500.0, 10.0, 20.0)
    assert quantiles._interpolated(df, quantiles._checked(df, [missed])) == {("x", 0.5): 500.0}


def test_monthly_clients_are_exact_when_few_and_close_when_many(spark):
    rows = spark.range(60_100).select(
        F.when(F.col("id") < 100, F.lit("2025-01-31")).otherwise("2025-02-01").cast("date").alias("date"),
        F.when(F.col("id") % 7 > 0, F.col("id")).alias("client_id"),
    )
    got = {r.month: r.approx_clients for r in approx.unique_clients_by_month(rows).collect()}
    many = sum(1 for i in range(100, 60_100) if i % 7)
    assert got[1] == sum(1 for i in range(100) if i % 7) and abs(got[2] - many) <= 0.05 * many


def test_exact_quantiles_match_numpy_on_skewed_data(spark):
    import numpy as np

    rng = np.random.default_rng(7)
    # Many repeats of one hot value plus a long tail, with a few NULLs.
    vals = np.concatenate([np.full(30000, 100.0), np.round(rng.lognormal(7, 1.5, 20000), 2)])
    rows = [(float(v),) for v in vals] + [(None,)] * 5
    df = spark.createDataFrame(rows, "x double").repartition(7)
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 0.999, 1.0]
    got = {r.p: r.value for r in exact_quantiles(df, ["x"], probs, accuracy=100).collect()}
    s = np.sort(vals)
    for p in probs:
        h = p * (len(s) - 1)
        lo, hi = int(np.floor(h)), int(np.ceil(h))
        want = s[lo] + (h - lo) * (s[hi] - s[lo])
        assert got[p] == pytest.approx(want, rel=1e-12), p


def test_histogram_edges_and_constant_column(spark):
    df = spark.createDataFrame([(0.0, 3.0), (5.0, 3.0), (10.0, None)], "a double, b double")
    got = profiling.histograms(df, {"a": 2, "b": 2}).collect()
    a = [(r.bin_lo, r.bin_hi, r.row_count) for r in got if r.column_name == "a"]
    b = [(r.bin_lo, r.bin_hi, r.row_count) for r in got if r.column_name == "b"]
    assert a == [(0.0, 5.0, 1), (5.0, 10.0, 2)]
    assert b == [(2.5, 3.0, 0), (3.0, 3.5, 2)]


def test_duplicate_rows_ignore_order_column(spark, edge_raw):
    three = edge_raw.where("row_seq = 1").unionByName(
        edge_raw.where("row_seq = 1").withColumn("row_seq", F.lit(100).cast("long"))
    ).unionByName(edge_raw.where("row_seq = 1").withColumn("row_seq", F.lit(101).cast("long")))
    assert profiling.duplicate_row_count(three).first().duplicate_rows == 2


def test_payment_labels_follow_value(spark, edge_raw):
    df = edge_raw.where("row_seq in (1, 2)")
    got = dict(profiling.amount_by_payment_method(df).collect())
    assert got == {"Chip/Digital": 1000.0, "Swipe/Manual": 900.0}


def test_kpi_summary_formats(spark, edge_raw):
    clean = quality.clean_transactions(edge_raw)
    enriched = features.enrich(clean, anomalies.upper_fence_value(clean))
    cfg = ReportConfig(as_of=dt.datetime(2025, 1, 1, 8, 30))
    rows = {r.kpi: r.value for r in reports.kpi_summary(reports.kpi_values(enriched), cfg).collect()}
    assert len(rows) == 14
    assert rows["Total Transactions"] == "9"
    assert rows["Report Generated"] == "2025-01-01 08:30"
    assert rows["Total Transaction Value (Rs)"] == "Rs 28,250"
    assert rows["Cities Covered"] == "3"
