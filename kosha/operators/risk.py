"""Random-forest stress-risk model: training rows, hold-out split, fit, accuracy, scores.

The label is the same-row financial stress flag, which is a rule over three of the model's
own features; the forest therefore learns that rule and its probability is a smoothed stress
score, not a forecast. Accuracy is reported beside the majority-class rate for that reason.

Training and scoring are ``pyspark.ml`` stages, so both run distributed; the only values that
reach the driver are counts and the fitted trees.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kosha.config import DEFAULT_CONFIG, RISK_FEATURES, RISK_LABEL, ReportConfig
from kosha.functions.bands import band
from kosha.functions.numeric import exact_mean_rounded, rnd
from kosha.functions.rollups import first_non_null
from kosha.session import stored

INT_FEATURES = {"credit_score", "num_credit_cards", "current_age"}

# Columns of clean rows from which features, label and the client roll-up are derived.
ROW_COLUMNS = (
    "row_seq",
    "client_id",
    "merchant_city",
    "amount",
    "current_age",
    "yearly_income",
    "total_debt",
    "credit_score",
    "num_credit_cards",
)
_SCORE_PREFIX = "_f_"

# Two classes are declared on the label so the forest always yields P(label = 1), even when
# a training set happens to hold only label 0.
_LABEL_META = {"ml_attr": {"type": "nominal", "num_vals": 2, "name": "label"}}


class EmptyTrainingSet(ValueError):
    """No clean row has all seven features set and finite."""


def _finite(c: str) -> Column:
    col = F.col(c)
    if c in INT_FEATURES:
        return col.isNotNull()
    return col.isNotNull() & ~F.isnan(col) & (F.abs(col) != float("inf"))


def training_set(enriched: DataFrame, *keep: str) -> DataFrame:
    """Rows whose seven features are all set and finite, with the stress flag as a 0/1 label.

    Columns named in ``keep`` are carried along.
    """
    ok = None
    for c in RISK_FEATURES:
        ok = _finite(c) if ok is None else ok & _finite(c)
    # Features come out of a one-element array: the filter then uses them as they are and does not
    # derive them again for each of its conditions.
    row = F.struct(*RISK_FEATURES, F.col("financial_stress_flag").cast("int").alias("label"))
    rows = enriched.select("row_seq", *keep, F.inline(F.array(row)))
    return rows.where(ok).select("row_seq", *RISK_FEATURES, "label", *keep)


def held_out(config: ReportConfig = DEFAULT_CONFIG, key: str = "row_seq") -> Column:
    """Reproducible test-side membership from a seeded hash of the row's own key.

    The assignment depends on nothing but the key and the seed, so it is the same whatever
    the partitioning or row order; the hash is uniform, so the share converges to the target.
    """
    bucket = F.pmod(F.xxhash64(F.col(key), F.lit(config.seed)), F.lit(10000))
    return bucket < F.lit(int(round(config.test_share * 10000)))


def holdout_split(training: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    return training.select("row_seq", held_out(config).alias("held_out"))


def _forest(config: ReportConfig) -> Pipeline:
    assembler = VectorAssembler(inputCols=list(RISK_FEATURES), outputCol="features", handleInvalid="error")
    forest = RandomForestClassifier(
        featuresCol="features",
        labelCol="label",
        numTrees=config.num_trees,
        maxDepth=config.max_depth,
        seed=config.seed,
        featureSubsetStrategy=config.feature_subset,
        maxBins=config.max_bins,
    )
    return Pipeline(stages=[assembler, forest])


def fit(training: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> PipelineModel:
    """Fit the forest on the rows not held out."""
    return fit_all(training.where(~held_out(config)), config)


def fit_all(training: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> PipelineModel:
    """Fit the forest on all given rows.

    Rows are dealt by key into partitions and sorted there, so the bootstrap of each partition sees
    the same rows in the same order whatever the cluster's layout. The number of partitions depends
    on nothing but the number of rows, so that no partition outgrows a task.
    """
    # Stored first, since the forest reads its input several times.
    rows = stored(
        training.select(*[F.col(c).cast("double").alias(c) for c in RISK_FEATURES], F.col("label").cast("double").alias("label"), "row_seq"),
        "training-rows",
    )
    n = rows.count()
    if n == 0:
        raise EmptyTrainingSet("no training rows: every row lacks a finite feature or is held out")
    train = (
        rows.withColumn("label", F.col("label").alias("label", metadata=_LABEL_META))
        .repartition(max(config.training_partitions, math.ceil(n / config.partition_rows)), "row_seq")
        .sortWithinPartitions("row_seq")
    )
    return _forest(config).fit(train)


def _probability_of_stress(model: PipelineModel, df: DataFrame) -> DataFrame:
    out = model.transform(df)
    return out.withColumn("_p1", vector_to_array(F.col("probability"))[1])


def accuracy(model: PipelineModel, training: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Hold-out accuracy and majority-class rate, in percent to one place."""
    test = training.where(held_out(config)).select(
        *[F.col(c).cast("double").alias(c) for c in RISK_FEATURES], F.col("label").cast("double").alias("label")
    )
    scored = _probability_of_stress(model, test)
    predicted = F.when(F.col("_p1") > 0.5, 1.0).otherwise(0.0)
    n = F.count(F.lit(1))
    ones = F.count_if(F.col("label") == 1.0)
    return scored.agg(
        n.alias("test_rows"),
        rnd(F.try_divide(F.count_if(predicted == F.col("label")).cast("double"), n.cast("double")) * 100.0, 1).alias(
            "accuracy_pct"
        ),
        rnd(F.try_divide(F.greatest(ones, n - ones).cast("double"), n.cast("double")) * 100.0, 1).alias("majority_pct"),
    )


def score(model: PipelineModel, enriched: DataFrame, digits: int = 1) -> DataFrame:
    """Append ``churn_probability`` = 100 x P(stress), rounded to ``digits``, to every row.

    A missing or infinite feature counts as 0 when scoring, so every clean row gets a score;
    the published feature columns keep their original values.
    """
    cols = enriched.columns
    kept = {_SCORE_PREFIX + c: F.col(c) for c in RISK_FEATURES}
    filled = enriched.withColumns(kept).withColumns(
        {c: F.when(_finite(c), F.col(c).cast("double")).otherwise(F.lit(0.0)) for c in RISK_FEATURES}
    )
    out = _probability_of_stress(model, filled)
    return out.select(
        *[F.col(_SCORE_PREFIX + c).alias(c) if c in RISK_FEATURES else F.col(c) for c in cols],
        rnd(F.col("_p1") * 100.0, digits).alias("churn_probability"),
    )


def client_risk(scored: DataFrame) -> DataFrame:
    """One row per client: first known profile, mean health and mean risk, labelled, riskiest first."""
    out = (
        scored.where(F.col("client_id").isNotNull())
        .groupBy("client_id")
        .agg(
            first_non_null("merchant_city").alias("city"),
            first_non_null("current_age").alias("age"),
            first_non_null("yearly_income").alias("yearly_income"),
            first_non_null("credit_score").alias("credit_score"),
            exact_mean_rounded("financial_health_score", 2, 2).alias("health_score"),
            exact_mean_rounded("churn_probability", 1, 2).alias("churn_probability"),
        )
    )
    return out.select(
        "client_id",
        "city",
        "age",
        rnd("yearly_income", 2).alias("yearly_income"),
        "credit_score",
        "health_score",
        "churn_probability",
        band("churn_probability", RISK_LABEL).alias("churn_risk_label"),
    ).orderBy(F.col("churn_probability").desc_nulls_last(), F.col("client_id").asc())


def label_counts(churn: DataFrame) -> DataFrame:
    return churn.agg(
        F.count_if(F.col("churn_risk_label") == "Critical Risk").alias("critical_clients"),
        F.count_if(F.col("churn_risk_label") == "High Risk").alias("high_clients"),
    )


def overview(churn: DataFrame) -> DataFrame:
    return churn.agg(
        exact_mean_rounded("churn_probability", 2, 2).alias("avg_probability"),
        F.max("churn_probability").alias("max_probability"),
    )


def feature_importances(model: PipelineModel, train_rows: int, config: ReportConfig = DEFAULT_CONFIG) -> list[tuple]:
    """The fitted forest described per feature: importance, plus its size and settings."""
    forest = model.stages[-1]
    imp = forest.featureImportances.toArray().tolist()
    return [
        (f, float(w), int(forest.getNumTrees), int(config.max_depth), int(forest.totalNumNodes), int(train_rows))
        for f, w in zip(RISK_FEATURES, imp)
    ]


def save(model: PipelineModel, path: str) -> None:
    """Persist the fitted model, replacing an older model at ``path``."""
    model.write().overwrite().save(path)


def load(path: str) -> PipelineModel:
    return PipelineModel.load(path)
