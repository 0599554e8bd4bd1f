"""Row-level features of clean transactions: calendar parts, segments, ratios and scores.

Every feature is a native column expression. The two table-wide statistics (the largest
income, used by the health score, and the amount fence, used by the anomaly flag) are
scalar subqueries or literals, so each row is enriched in one projection without a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kosha.config import (
    AGE_GROUP,
    CREDIT_CATEGORY,
    DEFAULT_CONFIG,
    HEALTH_TIER,
    INCOME_SEGMENT,
    SAVINGS_SEGMENT,
    ReportConfig,
)
from kosha.functions.bands import band
from kosha.functions.numeric import clip_keep_null, ratio_with_infinity, rnd
from kosha.functions.sqltext import band_sql, rnd_sql
from kosha.operators.quality import CLEAN_ROWS_SQL
from kosha.sources.schema import DERIVED_COLUMNS


def calendar_columns(date_col: str = "date") -> dict[str, Column]:
    """Year, month, full month name, quarter, full day name and weekend flag of a date.

    Names use ``date_format`` (``MMMM``/``EEEE``); ``weekday`` counts Monday as 0. The weekend
    flag is false, never NULL, when the date is missing.
    """
    d = F.col(date_col)
    return {
        "year": F.year(d),
        "month": F.month(d),
        "month_name": F.date_format(d, "MMMM"),
        "quarter": F.quarter(d),
        "day_of_week": F.date_format(d, "EEEE"),
        "is_weekend": F.coalesce(F.weekday(d) >= 5, F.lit(False)),
    }


def segment_columns() -> dict[str, Column]:
    """Age group, income segment and credit category bands."""
    return {
        "age_group": band("current_age", AGE_GROUP),
        "income_segment": band("yearly_income", INCOME_SEGMENT),
        "credit_category": band("credit_score", CREDIT_CATEGORY),
    }


def debt_to_income() -> Column:
    """``rnd(total_debt / yearly_income, 4)``; infinite for zero income with debt, NULL for 0/0."""
    raw = ratio_with_infinity("total_debt", "yearly_income")
    return F.when(F.abs(raw) == float("inf"), raw).otherwise(rnd(raw, 4))


def max_income(clean: DataFrame) -> Column:
    """Largest non-null income over the clean rows, as a scalar subquery (one value)."""
    return clean.agg(F.max("yearly_income")).scalar()


def health_score(top_income: Column, config: ReportConfig = DEFAULT_CONFIG, dti: Column | None = None) -> Column:
    """Weighted credit, debt-ratio and income score, summed in that order, rounded to 2 places.

    The credit term is not clipped; the ratio is clipped into [0, 1] keeping NULL; the income
    term compares ``log1p`` of the income with that of the largest income.
    """
    r = dti if dti is not None else F.col("debt_to_income")
    credit_term = (F.col("credit_score") - config.credit_floor) / F.lit(float(config.credit_span)) * config.w_credit
    dti_term = (F.lit(1.0) - clip_keep_null(r, 0.0, 1.0)) * config.w_dti
    denom = F.log1p(top_income)
    income_term = F.when(denom != 0, F.log1p(F.col("yearly_income")) / denom) * config.w_income
    return rnd(credit_term + dti_term + income_term, 2)


def savings_columns(config: ReportConfig = DEFAULT_CONFIG) -> dict[str, Column]:
    """Monthly income, monthly EMI and the capacity left after this one transaction."""
    monthly_income = F.col("yearly_income") / 12.0
    emi = F.col("total_debt") * config.emi_rate
    raw = rnd(monthly_income - F.col("amount") - emi, 2)
    capacity = F.when(raw < 0, F.lit(0.0)).otherwise(raw)
    return {
        "monthly_income": monthly_income,
        "monthly_debt_emi": emi,
        "savings_capacity": capacity,
    }


def payment_method(col: str = "use_chip") -> Column:
    """``Chip/Digital`` for exactly ``Yes``, ``Swipe/Manual`` for exactly ``No``, else NULL."""
    c = F.col(col)
    return F.when(c == "Yes", F.lit("Chip/Digital")).when(c == "No", F.lit("Swipe/Manual"))


def stress_flag(config: ReportConfig = DEFAULT_CONFIG, dti: Column | None = None) -> Column:
    """High debt ratio, weak credit and low income together; a comparison with NULL is false."""
    r = dti if dti is not None else F.col("debt_to_income")
    cond = (r > config.stress_dti) & (F.col("credit_score") < config.stress_credit) & (
        F.col("yearly_income") < config.stress_income
    )
    return F.coalesce(cond, F.lit(False))


def anomaly_label(upper_fence: Column | float | None) -> Column:
    """``Unusually Large`` strictly above the upper fence, else ``Normal``; never NULL."""
    fence = upper_fence if isinstance(upper_fence, Column) else F.lit(upper_fence).cast("double")
    return F.when(F.col("amount") > fence, F.lit("Unusually Large")).otherwise(F.lit("Normal"))


def with_scores(clean: DataFrame, top_income: Column, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Adds the ratio, health score and tier, savings and the stress flag (no fence needed)."""
    df = clean.withColumns({"debt_to_income": debt_to_income()})
    df = df.withColumns({"financial_health_score": health_score(top_income, config)})
    df = df.withColumns({"health_tier": band("financial_health_score", HEALTH_TIER)})
    df = df.withColumns(savings_columns(config))
    df = df.withColumns(
        {
            "savings_segment": band("savings_capacity", SAVINGS_SEGMENT),
            "financial_stress_flag": stress_flag(config),
        }
    )
    return df


def enrich(
    clean: DataFrame,
    upper_fence: Column | float | None,
    config: ReportConfig = DEFAULT_CONFIG,
    top_income: Column | None = None,
) -> DataFrame:
    """Every derived column of the detail table, appended in publication order."""
    top = top_income if top_income is not None else max_income(clean)
    df = clean.withColumns(calendar_columns())
    df = df.withColumns(segment_columns())
    df = with_scores(df, top, config)
    df = df.withColumns({"payment_method": payment_method(), "txn_anomaly": anomaly_label(upper_fence)})
    base = [c for c in clean.columns if c not in DERIVED_COLUMNS]
    return df.select(*base, *DERIVED_COLUMNS)


# Oracle SQL (DuckDB): every row feature over the clean rows, as the view ``enriched``.
FEATURES_SQL = (
    CLEAN_ROWS_SQL
    + f""",
top AS (SELECT max(yearly_income) AS m FROM clean),
ratio AS (
  SELECT *,
    CASE WHEN total_debt IS NULL OR yearly_income IS NULL THEN NULL
         WHEN yearly_income = 0 THEN
           CASE WHEN total_debt > 0 THEN 'Infinity'::DOUBLE WHEN total_debt < 0 THEN '-Infinity'::DOUBLE END
         ELSE {rnd_sql('total_debt / yearly_income', 4)} END AS debt_to_income
  FROM clean
),
scored AS (
  SELECT ratio.*,
    {rnd_sql('''CAST(credit_score - 300 AS DOUBLE) / 600 * 50
      + (1 - CASE WHEN debt_to_income < 0 THEN 0 WHEN debt_to_income > 1 THEN 1 ELSE debt_to_income END) * 30
      + ln(1 + yearly_income) / ln(1 + top.m) * 20''', 2)} AS financial_health_score,
    yearly_income / 12 AS monthly_income,
    total_debt * 0.02 AS monthly_debt_emi,
    {rnd_sql('yearly_income / 12 - amount - total_debt * 0.02', 2)} AS _capacity
  FROM ratio, top
),
enriched AS (
  SELECT * EXCLUDE (_capacity),
    year(date) AS year, month(date) AS month, strftime(date, '%B') AS month_name,
    quarter(date) AS quarter, strftime(date, '%A') AS day_of_week,
    coalesce(isodow(date) >= 6, false) AS is_weekend,
    {band_sql('current_age', AGE_GROUP)} AS age_group,
    {band_sql('yearly_income', INCOME_SEGMENT)} AS income_segment,
    {band_sql('credit_score', CREDIT_CATEGORY)} AS credit_category,
    {band_sql('financial_health_score', HEALTH_TIER)} AS health_tier,
    CASE WHEN _capacity < 0 THEN 0.0 ELSE _capacity END AS savings_capacity,
    {band_sql('CASE WHEN _capacity < 0 THEN 0.0 ELSE _capacity END', SAVINGS_SEGMENT)} AS savings_segment,
    CASE use_chip WHEN 'Yes' THEN 'Chip/Digital' WHEN 'No' THEN 'Swipe/Manual' END AS payment_method,
    coalesce(debt_to_income > 0.4 AND credit_score < 670 AND yearly_income < 400000, false)
      AS financial_stress_flag
  FROM scored
)
"""
)

CALENDAR_FEATURES_SQL = FEATURES_SQL + "SELECT row_seq, year, month, month_name, quarter, day_of_week, is_weekend FROM enriched"
CUSTOMER_BANDS_SQL = FEATURES_SQL + "SELECT row_seq, age_group, income_segment, credit_category FROM enriched"
DEBT_TO_INCOME_SQL = FEATURES_SQL + "SELECT row_seq, debt_to_income FROM enriched"
PAYMENT_METHOD_SQL = FEATURES_SQL + "SELECT row_seq, payment_method FROM enriched"
FINANCIAL_HEALTH_SCORE_SQL = FEATURES_SQL + "SELECT row_seq, financial_health_score, health_tier FROM enriched"
SAVINGS_CAPACITY_SQL = (
    FEATURES_SQL
    + "SELECT row_seq, monthly_income, monthly_debt_emi, savings_capacity, savings_segment FROM enriched"
)
FINANCIAL_STRESS_FLAGS_SQL = FEATURES_SQL + "SELECT row_seq, financial_stress_flag FROM enriched"
TIER_COUNTS_SQL = (
    FEATURES_SQL
    + "SELECT count(*) FILTER (WHERE health_tier = 'Healthy') AS healthy_rows, "
    + "count(*) FILTER (WHERE health_tier = 'At Risk') AS at_risk_rows FROM enriched"
)
