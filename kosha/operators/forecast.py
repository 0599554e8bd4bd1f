"""Forecast of which clients will be financially stressed next month.

The stress-risk model scores a rule over the same row. Here the label lies ahead: a row is
labelled by whether its client is stressed in the following calendar month, so the model only
learns from months whose outcome was known when the forecast is made.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kosha.config import DEFAULT_CONFIG, ReportConfig
from kosha.operators import risk
from kosha.operators.features import debt_to_income, stress_flag


def last_full_month(config: ReportConfig = DEFAULT_CONFIG) -> dt.date:
    """First day of the last calendar month that had ended at ``as_of``."""
    return (config.as_of.date().replace(day=1) - dt.timedelta(days=1)).replace(day=1)


def in_month(month: dt.date, later: int = 0) -> Column:
    """The row is dated in the month ``later`` months after ``month``."""
    start = F.lit(month)
    return (F.col("date") >= F.add_months(start, later)) & (F.col("date") < F.add_months(start, later + 1))


def labelled_rows(enriched: DataFrame, month: dt.date) -> DataFrame:
    """Training rows dated before ``month``, labelled by the client's stress one month later.

    Rows of clients without transactions in the following month have no label and are left out.
    """
    month_of = F.trunc("date", "month")
    following = (
        enriched.where(F.col("client_id").isNotNull())
        .groupBy("client_id", F.add_months(month_of, -1).alias("month"))
        .agg(F.bool_or("financial_stress_flag").cast("int").alias("label"))
    )
    rows = risk.training_set(enriched, "client_id", "date").where(F.col("date") < F.lit(month)).drop("label")
    return rows.withColumn("month", month_of).join(following, ["client_id", "month"])


def fit(enriched: DataFrame, month: dt.date, config: ReportConfig = DEFAULT_CONFIG) -> PipelineModel | None:
    """The forest over all labelled rows before ``month``; None if there are none."""
    try:
        return risk.fit_all(labelled_rows(enriched, month), config)
    except risk.EmptyTrainingSet:
        return None


def forecast(model: PipelineModel | None, enriched: DataFrame, month: dt.date) -> DataFrame:
    """Per client active in ``month``: stressed now, and the percent probability for next month."""
    now = enriched.where(in_month(month) & F.col("client_id").isNotNull())
    scored = risk.score(model, now, digits=9) if model else now.withColumn("churn_probability", F.lit(0.0))
    return scored.groupBy("client_id").agg(
        F.bool_or("financial_stress_flag").alias("stressed_now"),
        F.avg("churn_probability").alias("stress_probability"),
    )


def with_outcome(
    forecasts: DataFrame, clean: DataFrame, month: dt.date, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Add what happened: whether a clean row of the next month is stressed, NULL without rows."""
    outcome = (
        clean.where(in_month(month, 1))
        .groupBy("client_id")
        .agg(F.bool_or(stress_flag(config, dti=debt_to_income())).alias("stressed_next"))
    )
    return forecasts.join(outcome, "client_id", "left")


def forecast_quality(forecasts: DataFrame) -> DataFrame:
    """One row: clients with a known outcome, those stressed, and the area under the ROC curve.

    The area is NULL unless both outcomes occur.
    """
    known = forecasts.where(F.col("stressed_next").isNotNull())
    clients, stressed = known.agg(F.count(F.lit(1)), F.count_if("stressed_next")).first()
    area = None
    if 0 < stressed < clients:
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="stress_probability", labelCol="label")
        area = evaluator.evaluate(known.withColumn("label", F.col("stressed_next").cast("double")))
    return forecasts.sparkSession.createDataFrame(
        [(clients, stressed, area)], "clients long, stressed_clients long, area_under_roc double"
    )
