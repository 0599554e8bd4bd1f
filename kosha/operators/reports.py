"""Headline KPIs and the summary tables behind the dashboard.

Means are taken from exact decimal sums and rounded half to even, so a rounded figure does not
depend on how rows were split across tasks. Client counts are exact distinct counts; NULL
group keys are dropped and empty bands do not appear.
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
    Band,
    ReportConfig,
)
from kosha.functions import formatting as fmt
from kosha.functions.bands import band_rank
from kosha.functions.numeric import (
    decimal_sum,
    exact_mean,
    exact_mean_rounded,
    exact_sum_rounded,
    share_pct,
)
from kosha.functions.rollups import first_non_null
from kosha.functions.sqltext import band_order_sql, exact_mean_rounded_sql, exact_mean_sql
from kosha.operators.features import FEATURES_SQL
from kosha.operators.quality import timestamp_literal

# Decimal places of each measured column, for exact sums.
SCALE = {
    "amount": 2,
    "yearly_income": 2,
    "total_debt": 2,
    "savings_capacity": 2,
    "financial_health_score": 2,
    "credit_score": 0,
    "current_age": 0,
    "churn_probability": 1,
}


def avg2(col: str) -> Column:
    """Exact mean rounded half to even at 2 places."""
    return exact_mean_rounded(col, SCALE[col], 2)


def clients() -> Column:
    return F.count_distinct("client_id")


def kpi_values(enriched: DataFrame) -> DataFrame:
    """The headline KPIs as one typed, unrounded row over the clean, enriched rows."""
    main = enriched.agg(
        F.count(F.lit(1)).alias("total_transactions"),
        decimal_sum("amount", 2).cast("double").alias("total_value"),
        exact_mean("amount", 2).alias("avg_value"),
        clients().alias("unique_clients"),
        exact_mean("financial_health_score", 2).alias("avg_health_score"),
        share_pct(F.col("health_tier") == "Healthy").alias("healthy_pct"),
        F.count_distinct(F.when(F.col("financial_stress_flag"), F.col("client_id"))).alias("early_warning_clients"),
        exact_mean("savings_capacity", 2).alias("avg_savings_capacity"),
        share_pct(F.col("payment_method") == "Chip/Digital").alias("digital_pct"),
        share_pct(F.col("credit_score") >= DEFAULT_CONFIG.high_credit).alias("high_credit_pct"),
        F.count_distinct("merchant_city").alias("cities_covered"),
        F.count_distinct("merchant_state").alias("states_covered"),
        share_pct(F.col("health_tier") == "At Risk").alias("at_risk_pct"),
    )
    income = (
        enriched.where(F.col("client_id").isNotNull())
        .groupBy("client_id")
        .agg(first_non_null("yearly_income").alias("yearly_income"))
        .agg(exact_mean("yearly_income", 2).alias("avg_client_income"))
    )
    return main.crossJoin(income).select(
        "total_transactions",
        "total_value",
        "avg_value",
        "unique_clients",
        "avg_client_income",
        "avg_health_score",
        "healthy_pct",
        "early_warning_clients",
        "avg_savings_capacity",
        "digital_pct",
        "high_credit_pct",
        "cities_covered",
        "states_covered",
        "at_risk_pct",
    )


def kpi_summary(kpis: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """The fourteen KPIs as labelled, formatted text rows, in dashboard order."""
    rows = [
        ("Total Transactions", fmt.grouped_int(F.col("total_transactions"))),
        ("Total Transaction Value (Rs)", fmt.rupees(F.col("total_value"))),
        ("Avg Transaction Value (Rs)", fmt.rupees(F.col("avg_value"))),
        ("Unique Clients", fmt.grouped_int(F.col("unique_clients"))),
        ("Avg Yearly Income (Rs)", fmt.rupees(F.col("avg_client_income"))),
        ("Avg Financial Health Score", fmt.out_of_100(F.col("avg_health_score"))),
        ("Healthy Clients %", fmt.percent(F.col("healthy_pct"))),
        ("Early Warning Clients", fmt.grouped_int(F.col("early_warning_clients"))),
        ("Avg Monthly Savings Capacity", fmt.rupees(F.col("avg_savings_capacity"))),
        ("Digital Payment Adoption %", fmt.percent(F.col("digital_pct"))),
        ("High Credit Score Users %", fmt.percent(F.col("high_credit_pct"))),
        ("Cities Covered", fmt.plain_int(F.col("cities_covered"))),
        ("States Covered", fmt.plain_int(F.col("states_covered"))),
        ("Report Generated", F.date_format(timestamp_literal(config.as_of), "yyyy-MM-dd HH:mm")),
    ]
    structs = [
        F.struct(F.lit(i).cast("int").alias("position"), F.lit(k).alias("kpi"), v.alias("value"))
        for i, (k, v) in enumerate(rows, start=1)
    ]
    return kpis.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def _by_key(enriched: DataFrame, key: str, aggs: list[Column]) -> DataFrame:
    return enriched.where(F.col(key).isNotNull()).groupBy(key).agg(*aggs)


def _by_band(enriched: DataFrame, spec: Band, aggs: list[Column]) -> DataFrame:
    return _by_key(enriched, spec.name, aggs).orderBy(band_rank(spec.name, spec))


def city_performance(enriched: DataFrame) -> DataFrame:
    """Merchant cities by transaction value, with their customers' health, income and credit."""
    return _by_key(
        enriched,
        "merchant_city",
        [
            F.count("transaction_id").alias("transactions"),
            exact_sum_rounded("amount", 2).alias("total_value"),
            avg2("amount").alias("avg_txn_value"),
            avg2("financial_health_score").alias("avg_health_score"),
            avg2("yearly_income").alias("avg_income"),
            avg2("credit_score").alias("avg_credit_score"),
            clients().alias("unique_clients"),
        ],
    ).orderBy(F.col("total_value").desc_nulls_last(), F.col("merchant_city").asc())


def income_segments(enriched: DataFrame) -> DataFrame:
    return _by_band(
        enriched,
        INCOME_SEGMENT,
        [
            clients().alias("clients"),
            avg2("financial_health_score").alias("avg_health_score"),
            avg2("savings_capacity").alias("avg_savings_cap"),
            avg2("amount").alias("avg_txn_value"),
            avg2("credit_score").alias("avg_credit_score"),
        ],
    )


def credit_analysis(enriched: DataFrame) -> DataFrame:
    return _by_band(
        enriched,
        CREDIT_CATEGORY,
        [
            clients().alias("count"),
            avg2("yearly_income").alias("avg_income"),
            avg2("total_debt").alias("avg_debt"),
            avg2("savings_capacity").alias("avg_savings_cap"),
            avg2("amount").alias("avg_txn_value"),
        ],
    )


def monthly_trend(enriched: DataFrame) -> DataFrame:
    """Transactions, value and active clients per calendar month that has rows."""
    return (
        enriched.where(F.col("date").isNotNull())
        .groupBy(F.year("date").alias("year"), F.month("date").alias("month"))
        .agg(
            F.count("transaction_id").alias("transactions"),
            exact_sum_rounded("amount", 2).alias("total_value"),
            avg2("amount").alias("avg_value"),
            clients().alias("unique_clients"),
        )
        .orderBy("year", "month")
    )


def age_group_analysis(enriched: DataFrame) -> DataFrame:
    return _by_band(
        enriched,
        AGE_GROUP,
        [
            clients().alias("clients"),
            avg2("amount").alias("avg_txn_value"),
            avg2("yearly_income").alias("avg_income"),
            avg2("financial_health_score").alias("avg_health_score"),
            avg2("savings_capacity").alias("avg_savings_cap"),
        ],
    )


def financial_health(enriched: DataFrame) -> DataFrame:
    return _by_band(
        enriched,
        HEALTH_TIER,
        [
            clients().alias("count"),
            avg2("yearly_income").alias("avg_income"),
            avg2("credit_score").alias("avg_credit"),
            avg2("total_debt").alias("avg_debt"),
            avg2("savings_capacity").alias("avg_savings_cap"),
        ],
    )


def savings_segments(enriched: DataFrame) -> DataFrame:
    return _by_band(
        enriched,
        SAVINGS_SEGMENT,
        [
            clients().alias("count"),
            avg2("yearly_income").alias("avg_income"),
            avg2("financial_health_score").alias("avg_health"),
            avg2("amount").alias("avg_txn"),
        ],
    )


def savings_by_city(enriched: DataFrame) -> DataFrame:
    """Cities ranked by the mean savings capacity of their transactions."""
    return _by_key(enriched, "merchant_city", [avg2("savings_capacity").alias("avg_savings_capacity")]).orderBy(
        F.col("avg_savings_capacity").desc_nulls_last(), F.col("merchant_city").asc()
    )


def stressed_clients_by_city(alerts: DataFrame) -> DataFrame:
    """Cities ranked by the alerted clients whose first stressed city they are."""
    return (
        alerts.where(F.col("city").isNotNull())
        .groupBy("city")
        .agg(F.count(F.lit(1)).alias("alerted_clients"))
        .orderBy(F.col("alerted_clients").desc(), F.col("city").asc())
    )


def tier_counts(enriched: DataFrame) -> DataFrame:
    """Clean rows in the Healthy and in the At Risk tier."""
    return enriched.agg(
        F.count_if(F.col("health_tier") == "Healthy").alias("healthy_rows"),
        F.count_if(F.col("health_tier") == "At Risk").alias("at_risk_rows"),
    )


# Oracle SQL (DuckDB) of the summaries, over the clean, enriched rows.
def _mean_sql(col: str) -> str:
    return exact_mean_rounded_sql(col, SCALE[col], 2)


def _band_report_sql(spec: Band, cols: list[tuple[str, str]]) -> str:
    select = ",\n  ".join(f"{expr} AS {name}" for name, expr in cols)
    return (
        FEATURES_SQL
        + f"""SELECT {spec.name},
  {select}
FROM enriched WHERE {spec.name} IS NOT NULL
GROUP BY {spec.name}
ORDER BY {band_order_sql(spec.name, spec)}"""
    )


CITY_PERFORMANCE_SQL = (
    FEATURES_SQL
    + f"""SELECT merchant_city,
  count(transaction_id) AS transactions,
  {exact_mean_rounded_sql('amount', 2).replace('count(amount)', '1')} AS total_value,
  {_mean_sql('amount')} AS avg_txn_value,
  {_mean_sql('financial_health_score')} AS avg_health_score,
  {_mean_sql('yearly_income')} AS avg_income,
  {_mean_sql('credit_score')} AS avg_credit_score,
  count(DISTINCT client_id) AS unique_clients
FROM enriched WHERE merchant_city IS NOT NULL
GROUP BY merchant_city
ORDER BY total_value DESC NULLS LAST, merchant_city"""
)

INCOME_SEGMENTS_SQL = _band_report_sql(
    INCOME_SEGMENT,
    [
        ("clients", "count(DISTINCT client_id)"),
        ("avg_health_score", _mean_sql("financial_health_score")),
        ("avg_savings_cap", _mean_sql("savings_capacity")),
        ("avg_txn_value", _mean_sql("amount")),
        ("avg_credit_score", _mean_sql("credit_score")),
    ],
)

CREDIT_ANALYSIS_SQL = _band_report_sql(
    CREDIT_CATEGORY,
    [
        ("count", "count(DISTINCT client_id)"),
        ("avg_income", _mean_sql("yearly_income")),
        ("avg_debt", _mean_sql("total_debt")),
        ("avg_savings_cap", _mean_sql("savings_capacity")),
        ("avg_txn_value", _mean_sql("amount")),
    ],
)

AGE_GROUP_ANALYSIS_SQL = _band_report_sql(
    AGE_GROUP,
    [
        ("clients", "count(DISTINCT client_id)"),
        ("avg_txn_value", _mean_sql("amount")),
        ("avg_income", _mean_sql("yearly_income")),
        ("avg_health_score", _mean_sql("financial_health_score")),
        ("avg_savings_cap", _mean_sql("savings_capacity")),
    ],
)

FINANCIAL_HEALTH_SQL = _band_report_sql(
    HEALTH_TIER,
    [
        ("count", "count(DISTINCT client_id)"),
        ("avg_income", _mean_sql("yearly_income")),
        ("avg_credit", _mean_sql("credit_score")),
        ("avg_debt", _mean_sql("total_debt")),
        ("avg_savings_cap", _mean_sql("savings_capacity")),
    ],
)

SAVINGS_SEGMENTS_SQL = _band_report_sql(
    SAVINGS_SEGMENT,
    [
        ("count", "count(DISTINCT client_id)"),
        ("avg_income", _mean_sql("yearly_income")),
        ("avg_health", _mean_sql("financial_health_score")),
        ("avg_txn", _mean_sql("amount")),
    ],
)

MONTHLY_TREND_SQL = (
    FEATURES_SQL
    + f"""SELECT year(date) AS year, month(date) AS month,
  count(transaction_id) AS transactions,
  {exact_mean_rounded_sql('amount', 2).replace('count(amount)', '1')} AS total_value,
  {_mean_sql('amount')} AS avg_value,
  count(DISTINCT client_id) AS unique_clients
FROM enriched WHERE date IS NOT NULL
GROUP BY 1, 2 ORDER BY 1, 2"""
)

SAVINGS_BY_CITY_SQL = (
    FEATURES_SQL
    + f"""SELECT merchant_city, {_mean_sql('savings_capacity')} AS avg_savings_capacity
FROM enriched WHERE merchant_city IS NOT NULL
GROUP BY merchant_city
ORDER BY avg_savings_capacity DESC NULLS LAST, merchant_city"""
)

KPI_VALUES_SQL = (
    FEATURES_SQL
    + f""", firsts AS (
  SELECT client_id, arg_min(yearly_income, row_seq) FILTER (WHERE yearly_income IS NOT NULL) AS inc
  FROM enriched WHERE client_id IS NOT NULL GROUP BY client_id
)
SELECT count(*) AS total_transactions,
  CAST(sum(CAST(amount AS DECIMAL(38,2))) AS DOUBLE) AS total_value,
  {exact_mean_sql('amount', 2)} AS avg_value,
  count(DISTINCT client_id) AS unique_clients,
  (SELECT {exact_mean_sql('inc', 2)} FROM firsts) AS avg_client_income,
  {exact_mean_sql('financial_health_score', 2)} AS avg_health_score,
  count(*) FILTER (WHERE health_tier = 'Healthy') / count(*) * 100 AS healthy_pct,
  count(DISTINCT client_id) FILTER (WHERE financial_stress_flag) AS early_warning_clients,
  {exact_mean_sql('savings_capacity', 2)} AS avg_savings_capacity,
  count(*) FILTER (WHERE payment_method = 'Chip/Digital') / count(*) * 100 AS digital_pct,
  count(*) FILTER (WHERE credit_score >= 740) / count(*) * 100 AS high_credit_pct,
  count(DISTINCT merchant_city) AS cities_covered,
  count(DISTINCT merchant_state) AS states_covered,
  count(*) FILTER (WHERE health_tier = 'At Risk') / count(*) * 100 AS at_risk_pct
FROM enriched"""
)
