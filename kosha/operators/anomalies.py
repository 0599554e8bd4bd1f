"""Outlier fence, anomaly flags and the early-warning client list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kosha.config import DEFAULT_CONFIG, ReportConfig
from kosha.functions.numeric import count_if, exact_mean_rounded, rnd
from kosha.functions.quantiles import approx_quantiles, exact_quantiles
from kosha.functions.rollups import first_non_null
from kosha.functions.sqltext import exact_mean_rounded_sql, rnd_sql
from kosha.operators.features import FEATURES_SQL
from kosha.operators.quality import CLEAN_ROWS_SQL


def amount_iqr_fence(clean: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Exact interpolated quartiles of the clean amounts and the upper fence ``q3 + k * iqr``."""
    q = exact_quantiles(clean, ["amount"], [0.25, 0.75])
    q1 = F.max(F.when(F.col("p") == 0.25, F.col("value")))
    q3 = F.max(F.when(F.col("p") == 0.75, F.col("value")))
    return _fence_row(q.agg(q1.alias("q1"), q3.alias("q3")), config)


def approx_amount_fence(clean: DataFrame, config: ReportConfig = DEFAULT_CONFIG, accuracy: int = 10000) -> DataFrame:
    """Opt-in sketch version of the fence: each quartile is a clean amount within n/accuracy ranks."""
    a = approx_quantiles(clean, "amount", [0.25, 0.75], accuracy)
    return _fence_row(a.select(F.col("value")[0].alias("q1"), F.col("value")[1].alias("q3")), config)


def _fence_row(q: DataFrame, config: ReportConfig) -> DataFrame:
    iqr = F.col("q3") - F.col("q1")
    return q.select(
        F.col("q1").cast("double").alias("q1"),
        F.col("q3").cast("double").alias("q3"),
        iqr.cast("double").alias("iqr"),
        (F.col("q3") + F.lit(config.iqr_k) * iqr).cast("double").alias("upper_fence"),
    )


def upper_fence_value(clean: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> float | None:
    """The fence as a number, to be inlined as a literal into the row-level flag."""
    row = amount_iqr_fence(clean, config).first()
    return None if row is None else row["upper_fence"]


def at_risk_alerts(enriched: DataFrame) -> DataFrame:
    """One row per client with a stressed row: first known profile and mean health score.

    The stressed rows are filtered first, then grouped, so "first" means the first among the
    client's stressed rows. Numbers are rounded to 2 places (the ratio a second time).
    Least healthy first.
    """
    stressed = enriched.where(F.col("financial_stress_flag") & F.col("client_id").isNotNull())
    out = stressed.groupBy("client_id").agg(
        first_non_null("current_age").alias("age"),
        first_non_null("merchant_city").alias("city"),
        first_non_null("yearly_income").alias("yearly_income"),
        first_non_null("credit_score").alias("credit_score"),
        first_non_null("total_debt").alias("total_debt"),
        first_non_null("debt_to_income").alias("debt_to_income"),
        exact_mean_rounded("financial_health_score", 2).alias("health_score"),
        first_non_null("health_tier").alias("health_tier"),
    )
    return out.select(
        "client_id",
        "age",
        "city",
        rnd("yearly_income", 2).alias("yearly_income"),
        "credit_score",
        rnd("total_debt", 2).alias("total_debt"),
        rnd("debt_to_income", 2).alias("debt_to_income"),
        "health_score",
        "health_tier",
    ).orderBy(F.col("health_score").asc_nulls_last(), F.col("client_id").asc())


def anomaly_counts(enriched: DataFrame) -> DataFrame:
    """Unusually large transactions and stressed rows (rows, not clients)."""
    return enriched.agg(
        count_if(F.col("txn_anomaly") == "Unusually Large").alias("large_transactions"),
        count_if(F.col("financial_stress_flag")).alias("stressed_rows"),
    )


# Oracle SQL (DuckDB) for the fence, the flags and the alert list.
_FENCE_CTE = """,
q AS (
  SELECT quantile_cont(amount, 0.25) AS q1, quantile_cont(amount, 0.75) AS q3 FROM clean
),
fence AS (SELECT q1, q3, q3 - q1 AS iqr, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q)
"""

AMOUNT_IQR_FENCE_SQL = CLEAN_ROWS_SQL + _FENCE_CTE + "SELECT q1, q3, iqr, upper_fence FROM fence"

LARGE_TRANSACTION_FLAGS_SQL = (
    CLEAN_ROWS_SQL
    + _FENCE_CTE
    + """SELECT row_seq, amount,
  CASE WHEN amount > upper_fence THEN 'Unusually Large' ELSE 'Normal' END AS txn_anomaly
FROM clean, fence"""
)

ANOMALY_COUNTS_SQL = (
    FEATURES_SQL
    + _FENCE_CTE
    + """SELECT count(*) FILTER (WHERE amount > upper_fence) AS large_transactions,
  count(*) FILTER (WHERE financial_stress_flag) AS stressed_rows
FROM enriched, fence"""
)


def _first_sql(col: str) -> str:
    return f"arg_min({col}, row_seq) FILTER (WHERE {col} IS NOT NULL)"


AT_RISK_ALERTS_SQL = (
    FEATURES_SQL
    + f"""SELECT client_id,
  {_first_sql('current_age')} AS age,
  {_first_sql('merchant_city')} AS city,
  {rnd_sql(_first_sql('yearly_income'), 2)} AS yearly_income,
  {_first_sql('credit_score')} AS credit_score,
  {rnd_sql(_first_sql('total_debt'), 2)} AS total_debt,
  {rnd_sql(_first_sql('debt_to_income'), 2)} AS debt_to_income,
  {exact_mean_rounded_sql('financial_health_score', 2)} AS health_score,
  {_first_sql('health_tier')} AS health_tier
FROM enriched
WHERE financial_stress_flag AND client_id IS NOT NULL
GROUP BY client_id
ORDER BY health_score ASC NULLS LAST, client_id"""
)
