"""Profile and risk tables against the same figures computed with pandas."""

from __future__ import annotations

import csv
import datetime as dt
import glob

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from kosha.config import RISK_FEATURES
from kosha.operators import profiling, reports, risk
from kosha.plans import jobs


@pytest.fixture(scope="module")
def raw(sf_small):
    return pd.read_parquet(f"{sf_small}/card_txns.parquet").sort_values("row_seq").reset_index(drop=True)


def test_describe(spark, sf_small, raw):
    got = jobs.describe_columns(spark, sf_small).toPandas().set_index("column_name")
    want = raw[list(got.index)].astype("float64").describe().T
    want.columns = ["count", "mean", "std", "min", "q25", "q50", "q75", "max"]
    assert "client_id" in got.index
    pd.testing.assert_frame_equal(got.astype("float64"), want, check_names=False, rtol=1e-12)


def test_columns_preview_shares_and_city_incomes(spark, sf_small, raw):
    nulls = {r.column_name: r.null_count for r in jobs.column_profile(spark, sf_small).collect()}
    assert nulls == {c: int(raw[c].isna().sum()) for c in nulls} and len(nulls) >= 19
    assert [r.row_seq for r in jobs.preview_rows(spark, sf_small).collect()] == raw.row_seq.head(5).tolist()
    shares = {(r.column_name, r.value): r.pct for r in jobs.category_shares(spark, sf_small).collect()}
    payment = raw.use_chip.map({"Yes": "Chip/Digital", "No": "Swipe/Manual"})
    want = {(c, v): p * 100 for c, s in (("gender", raw.gender), ("payment", payment)) for v, p in s.value_counts(normalize=True).items()}
    assert shares == pytest.approx(want, abs=0.0501)
    means = raw.groupby("merchant_city").yearly_income.mean()
    ranked = jobs.city_income_ranking(spark, sf_small).collect()
    assert {r.merchant_city: r.avg_yearly_income for r in ranked} == pytest.approx(means.to_dict())
    assert ranked[0].overall == pytest.approx(means.mean())


def test_summary_and_its_csv_file(spark, sf_small, raw, scratch):
    got = {r.metric: r.value for r in jobs.exploration_summary_export(spark, sf_small, f"{scratch}/summary").collect()}
    assert list(got) == profiling.EDA_METRICS and len(got) == 18
    top = lambda c: min(raw[c].mode())
    assert (got["Top City"], got["Top State"]) == (top("merchant_city"), top("merchant_state"))
    values = list(got.values())
    assert values[:3] == [str(len(raw)), str(raw.client_id.nunique()), str(raw.merchant_city.nunique())]
    assert float(values[6]) == pytest.approx(raw.yearly_income.mean(), abs=0.006)
    (file,) = glob.glob(f"{scratch}/summary/*.csv")
    with open(file, encoding="utf-8", newline="") as f:
        assert list(csv.reader(f)) == [["metric", "value"], *map(list, got.items())]


def test_training_rows(spark, sf_small):
    scored = jobs.with_features(jobs.stored_clean_history(spark, sf_small))
    rows = scored.select("row_seq", "financial_stress_flag", *RISK_FEATURES).toPandas().set_index("row_seq")
    usable = np.isfinite(rows[list(RISK_FEATURES)].astype("float64")).all(axis=1)
    got = risk.training_set(scored).toPandas().set_index("row_seq")
    assert got.label.sort_index().to_dict() == rows[usable].financial_stress_flag.astype(int).sort_index().to_dict()


# Made-up scored rows: two clients, one of them without a first city, and rows without a client.
SCORED = "row_seq long, client_id long, merchant_city string, current_age int, yearly_income double, credit_score int, financial_health_score double, churn_probability double"
ROWS = [
    (1, 7, None, 30, None, 700, 50.0, 80.0),
    (2, 7, "Pune", 31, 1000.006, 600, 51.0, 90.1),
    (3, 8, "Goa", None, 5.0, None, None, 20.0),
    (4, 9, "Goa", 40, 5.0, 500, 10.0, 60.0),
    (5, None, "Goa", 40, 5.0, 500, 10.0, 100.0),
]


def test_client_risk_and_its_summaries(spark):
    clients = risk.client_risk(spark.createDataFrame(ROWS, SCORED)).cache()
    assert [tuple(r) for r in clients.collect()] == [
        (7, "Pune", 30, 1000.01, 700, 50.5, 85.05, "Critical Risk"),
        (9, "Goa", 40, 5.0, 500, 10.0, 60.0, "High Risk"),
        (8, "Goa", None, 5.0, None, None, 20.0, "Low Risk"),
    ]
    assert tuple(risk.label_counts(clients).first()) == (1, 1)
    assert tuple(risk.overview(clients).first()) == (55.02, 85.05)
    by_city = reports.stressed_clients_by_city(clients.unionByName(clients.withColumn("city", F.lit(None).cast("string"))))
    assert [tuple(r) for r in by_city.collect()] == [("Goa", 2), ("Pune", 1)]
