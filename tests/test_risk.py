"""Laws of the stress-risk model: split share and stability, scores, accuracy, reload."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from kosha.config import ReportConfig
from kosha.operators import features, risk
from kosha.plans import jobs


@pytest.fixture(scope="module")
def trained(spark, sf_mid):
    scored, training, model = jobs.trained_model(spark, sf_mid)
    return scored, training.cache(), model


def test_only_columns_in_use_are_carried_along(spark, trained):
    scored, _, _ = trained
    assert set(spark.read.parquet(*scored.inputFiles()).columns) == set(risk.ROW_COLUMNS)


def test_split_share_and_stability(spark, trained):
    _, training, _ = trained
    split = risk.holdout_split(training)
    n = split.count()
    share = split.where("held_out").count() / n
    assert n >= 10000 and abs(share - 0.2) <= 0.01
    again = risk.holdout_split(training.repartition(5).orderBy(F.rand(3)))
    assert sorted(split.collect()) == sorted(again.collect())


def test_scores_cover_every_row_and_rank_stress(spark, trained):
    scored, training, model = trained
    out = risk.score(model, scored).cache()
    assert out.count() == scored.count()
    assert out.where((F.col("churn_probability") < 0) | (F.col("churn_probability") > 100)).count() == 0
    lab = out.join(training.select("row_seq", "label"), "row_seq").select("label", "churn_probability")
    pos = [r.churn_probability for r in lab.where("label = 1").collect()]
    neg = [r.churn_probability for r in lab.where("label = 0").collect()]
    import bisect

    neg.sort()
    wins = sum(bisect.bisect_left(neg, p) + 0.5 * (bisect.bisect_right(neg, p) - bisect.bisect_left(neg, p)) for p in pos)
    assert wins / (len(pos) * len(neg)) >= 0.95


def test_accuracy_beats_majority(spark, trained):
    _, training, model = trained
    row = risk.accuracy(model, training).first()
    assert row.accuracy_pct >= row.majority_pct
    assert row.test_rows == training.where(risk.held_out()).count()


def test_reloaded_model_scores_identically(spark, trained, scratch):
    scored, _, model = trained
    path = os.path.join(scratch, "model")
    risk.save(model, path)
    a = risk.score(model, scored).select("row_seq", "churn_probability")
    b = risk.score(risk.load(path), scored).select("row_seq", F.col("churn_probability").alias("p2"))
    assert a.join(b, "row_seq").where(F.col("churn_probability") != F.col("p2")).count() == 0


def test_no_positive_labels_scores_zero(spark, trained):
    _, training, _ = trained
    negatives = training.withColumn("label", F.lit(0))
    model = risk.fit(negatives)
    out = risk.score(model, negatives.withColumn("financial_stress_flag", F.lit(False)))
    assert out.agg(F.max("churn_probability")).first()[0] == 0.0


def test_empty_training_set_is_a_clear_error(spark, trained):
    _, training, _ = trained
    with pytest.raises(risk.EmptyTrainingSet):
        risk.fit(training.limit(0))


def test_fit_does_not_depend_on_cluster_layout(spark, trained):
    _, training, _ = trained
    config = ReportConfig(num_trees=5)
    trees = lambda n: risk.fit(training.repartition(n), config).stages[-1].toDebugString.split("\n", 1)[1]
    assert trees(3) == trees(7)


def test_large_training_sets_are_derived_once_and_dealt_further(spark, monkeypatch):
    rows = spark.range(1000).selectExpr(
        "id as row_seq", "50d as amount", "300000d + id as yearly_income", "1000d * (id % 300) as total_debt",
        "cast(500 + id % 300 as int) as credit_score", "2 as num_credit_cards", "40 as current_age",
    )
    training = risk.training_set(features.with_scores(rows, F.lit(400000.0)))
    plan = training._jdf.queryExecution().optimizedPlan().toString()
    conditions = [line for line in plan.splitlines() if "Filter" in line]
    assert conditions and not any("LOG1P" in c or "rint" in c for c in conditions)

    class Partitions:
        def fit(self, train):
            return train.rdd.getNumPartitions()

    monkeypatch.setattr(risk, "_forest", lambda config: Partitions())
    assert risk.fit_all(training, ReportConfig(training_partitions=2)) == 2
    assert risk.fit_all(training, ReportConfig(training_partitions=2, partition_rows=150)) == 7
