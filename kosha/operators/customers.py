"""Views of clients over time and across segments."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kosha.config import AGE_GROUP, CREDIT_CATEGORY, DEFAULT_CONFIG, HEALTH_TIER, INCOME_SEGMENT, ReportConfig
from kosha.functions.numeric import decimal_sum
from kosha.operators.features import FEATURES_SQL, debt_to_income, stress_flag
from kosha.operators.profiles import PROFILE_ATTRIBUTES
from kosha.functions.sqltext import rnd_sql
from kosha.operators.quality import CLEAN_ROWS_SQL

SEGMENTS = [AGE_GROUP.name, INCOME_SEGMENT.name, CREDIT_CATEGORY.name, HEALTH_TIER.name]


def segment_drilldown(enriched: DataFrame) -> DataFrame:
    """Clients, transactions, value and mean scores for every combination of segments.

    A segment that is null stands for all of its labels. Rows are first reduced to one per client
    and labels, so the 16 groupings expand that table and not the transactions, in one scan.
    """
    per_client = enriched.groupBy("client_id", *SEGMENTS).agg(
        F.count("transaction_id").alias("transactions"),
        decimal_sum("amount", 2).alias("value"),
        decimal_sum("financial_health_score", 2).alias("health"),
        F.count("financial_health_score").alias("health_n"),
        decimal_sum("savings_capacity", 2).alias("savings"),
        F.count("savings_capacity").alias("savings_n"),
    )
    mean = lambda c: F.try_divide(F.sum(c).cast("double"), F.sum(f"{c}_n").cast("double"))
    unlabelled = [F.grouping(c) + F.col(c).isNotNull().cast("int") for c in SEGMENTS]
    grouped = per_client.cube(*SEGMENTS).agg(
        F.count_distinct("client_id").alias("clients"),
        F.sum("transactions").alias("transactions"),
        F.sum("value").cast("double").alias("total_value"),
        mean("health").alias("avg_health_score"),
        mean("savings").alias("avg_savings_cap"),
        # 0 where a row is grouped by a label that it lacks.
        F.least(*unlabelled).alias("_labelled"),
    )
    return grouped.where("_labelled > 0").drop("_labelled")


def profile_at_transaction(raw: DataFrame, clean: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each transaction with the profile that was known of its client when its date ended.

    Both sides are reduced to one row per client and day before they meet: what was learned on a
    day, and on which days a profile is asked for. So a client has at most as many rows in one
    task as there are days, however many transactions.
    """
    latest = lambda c: F.max_by(c, F.when(F.col(c).isNotNull(), F.struct("loaded_at", "row_seq")))
    learned = (
        raw.where("client_id is not null and loaded_at is not null")
        .groupBy("client_id", F.to_date("loaded_at").alias("date"))
        .agg(*(latest(c).alias(c) for c in PROFILE_ATTRIBUTES))
        .withColumn("asked", F.lit(False))
    )
    dated = clean.where("client_id is not null and date is not null").select("row_seq", "client_id", "date")
    asked = dated.select("client_id", "date").distinct().withColumn("asked", F.lit(True))
    # On the same day, what was learned comes first.
    so_far = Window.partitionBy("client_id").orderBy("date", "asked").rowsBetween(Window.unboundedPreceding, 0)
    known = (
        learned.unionByName(asked, allowMissingColumns=True)
        .withColumns({c: F.last(c, ignorenulls=True).over(so_far) for c in PROFILE_ATTRIBUTES})
        .where("asked")
        .withColumn("stressed_then", stress_flag(config, dti=debt_to_income()))
    )
    return dated.join(known, ["client_id", "date"]).select("row_seq", "client_id", "date", *PROFILE_ATTRIBUTES, "stressed_then")


def client_retention(clean: DataFrame, as_of: dt.datetime = DEFAULT_CONFIG.as_of) -> DataFrame:
    """Per month of first transaction, how many clients are active in each month after it.

    Months without active clients have a row too, up to the last month before ``as_of``.
    """
    month = F.trunc("date", "month")
    active = clean.where(F.col("client_id").isNotNull() & (F.col("date") < F.lit(as_of.date()))).select("client_id", month.alias("month")).distinct()
    first = active.groupBy("client_id").agg(F.min("month").alias("cohort_month"))
    cohorts = first.groupBy("cohort_month").agg(F.count("*").alias("cohort_clients"))
    since = F.months_between("month", "cohort_month").cast("int").alias("months_since")
    counts = active.join(first, "client_id").groupBy("cohort_month", since).agg(F.count("*").alias("active_clients"))
    last = F.months_between(F.trunc(F.lit((as_of - dt.timedelta(days=1)).date()), "month"), "cohort_month").cast("int")
    grid = cohorts.select("*", F.explode(F.sequence(F.lit(0), last)).alias("months_since"))
    return grid.join(counts, ["cohort_month", "months_since"], "left").na.fill(0, ["active_clients"]).select(
        "cohort_month",
        "months_since",
        "cohort_clients",
        "active_clients",
        (100.0 * F.col("active_clients") / F.col("cohort_clients")).alias("retained_pct"),
    )


# Oracle SQL (DuckDB).
_ALL = ", ".join(SEGMENTS)
SEGMENT_DRILLDOWN_SQL = (
    FEATURES_SQL
    + f"""
SELECT {_ALL}, count(DISTINCT client_id), count(transaction_id), CAST(sum(CAST(amount AS DECIMAL(38, 2))) AS DOUBLE),
  {", ".join(f"CAST(sum(CAST({c} AS DECIMAL(38, 2))) AS DOUBLE) / nullif(count({c}), 0)" for c in ("financial_health_score", "savings_capacity"))}
FROM enriched GROUP BY CUBE ({_ALL})
HAVING {" AND ".join(f"(grouping({c}) = 1 OR {c} IS NOT NULL)" for c in SEGMENTS)}
"""
)
_known = ", ".join(
    f"last(r.{c} ORDER BY r.loaded_at, r.row_seq) FILTER (WHERE r.{c} IS NOT NULL) AS {c}" for c in PROFILE_ATTRIBUTES
)
PROFILE_AT_TRANSACTION_SQL = (
    CLEAN_ROWS_SQL
    + f""",
known AS (
  SELECT c.row_seq, c.client_id, c.date, {_known}
  FROM clean c LEFT JOIN card_txns r ON r.client_id = c.client_id AND r.loaded_at < c.date + INTERVAL 1 DAY
  WHERE c.client_id IS NOT NULL AND c.date IS NOT NULL GROUP BY ALL
)
SELECT *, coalesce(credit_score < 670 AND yearly_income < 400000 AND
  CASE WHEN yearly_income = 0 THEN total_debt > 0 ELSE {rnd_sql('total_debt / yearly_income', 4)} > 0.4 END, false)
FROM known
"""
)
CLIENT_RETENTION_SQL = (
    CLEAN_ROWS_SQL
    + """,
active AS (SELECT DISTINCT client_id, date_trunc('month', date)::DATE AS month FROM clean WHERE client_id IS NOT NULL AND date < DATE '2025-11-01'),
firsts AS (SELECT client_id, min(month) AS cohort FROM active GROUP BY 1),
grid AS (
  SELECT cohort, count(*) AS n, unnest(range(0, datediff('month', cohort, DATE '2025-11-01'))) AS since FROM firsts GROUP BY 1
),
counts AS (SELECT cohort, datediff('month', cohort, month) AS since, count(*) AS a FROM active JOIN firsts USING (client_id) GROUP BY ALL)
SELECT cohort, since, n, coalesce(a, 0), 100.0 * coalesce(a, 0) / n FROM grid LEFT JOIN counts USING (cohort, since)
"""
)
