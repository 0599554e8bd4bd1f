"""How the monthly figures changed from one month-end report to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kosha.functions.numeric import decimal_sum
from kosha.operators.quality import dedup_keep_first, valid_amount
from kosha.streaming.drops import _ALL_ROWS


def monthly_trend_revisions(rows: DataFrame) -> DataFrame:
    """Transactions and value per month of date, as each month-end report knew them.

    There is a report for every month in which rows were loaded. It covers the rows loaded by
    its end, cleaned as always. A row that is loaded later but was exported earlier takes the
    place of the one that counted before, so figures can also fall.

    Reports are not recomputed one by one. Each id's first row is found per month of loading; it
    adds to the figures in the report where it starts to count and is taken off again in the one
    where another row replaces it. Running totals over these few changes give every report.
    Rows without a load time are in no report.
    """
    month = lambda c: F.trunc(F.to_date(c), "month")
    loaded = rows.where("loaded_at is not null").select(
        "row_seq", "transaction_id", "amount", month("date").alias("txn_month"), month("loaded_at").alias("report_month")
    )
    # One entry per month of loading, so the list fits into the plan.
    reports = sorted(r.report_month for r in loaded.select("report_month").distinct().collect())
    by_id = Window.partitionBy("transaction_id").orderBy("report_month")
    before = F.min("row_seq").over(by_id.rowsBetween(Window.unboundedPreceding, -1))
    counting = (
        dedup_keep_first(loaded, ["transaction_id", "report_month"])
        .withColumn("_before", before)
        .where("_before is null or row_seq < _before")
        .withColumn("_until", F.lead("report_month").over(by_id))
        .where(valid_amount() & F.col("txn_month").isNotNull())
    )
    change = lambda month, sign: F.struct(F.col(month).alias("report_month"), F.lit(sign).alias("sign"))
    changes = (
        counting.select("txn_month", "transaction_id", "amount", F.explode(F.array(change("report_month", 1), change("_until", -1))).alias("_c"))
        .select("txn_month", "_c.*", F.col("transaction_id").isNotNull().cast("int").alias("known"), "amount")
        .where("report_month is not null")
        .groupBy("txn_month", "report_month")
        .agg(
            F.sum("sign").alias("rows"),
            F.sum(F.col("sign") * F.col("known")).alias("transactions"),
            decimal_sum(F.col("sign") * F.col("amount"), 2).alias("value"),
        )
    )
    every_report = F.explode(F.array(*map(F.lit, reports)) if reports else F.array().cast("array<date>"))
    grid = changes.select("txn_month").distinct().select("txn_month", every_report.alias("report_month"))
    by_month = Window.partitionBy("txn_month").orderBy("report_month")
    so_far = lambda c: F.sum(c).over(by_month.rowsBetween(Window.unboundedPreceding, 0))
    totals = grid.join(changes, ["txn_month", "report_month"], "left").select(
        "report_month", "txn_month", *(so_far(c).alias(c) for c in ("rows", "transactions", "value"))
    )
    value = F.when(F.col("rows") > 0, F.col("value"))
    return (
        totals.withColumn("_change", value - F.lag(value).over(by_month))
        .where("rows > 0")
        .select(
            "report_month",
            "txn_month",
            "transactions",
            F.col("value").cast("double").alias("total_value"),
            F.col("_change").cast("double").alias("value_change"),
        )
    )


# Oracle SQL (DuckDB): every report computed from its own rows.
MONTHLY_TREND_REVISIONS_SQL = (
    _ALL_ROWS
    + """
, reports AS (SELECT DISTINCT date_trunc('month', loaded_at)::DATE AS report_month FROM all_rows),
known AS (
  SELECT report_month, a.* FROM reports JOIN all_rows a ON loaded_at < report_month + INTERVAL 1 MONTH
  QUALIFY row_number() OVER (PARTITION BY report_month, transaction_id ORDER BY row_seq) = 1
),
trend AS (
  SELECT report_month, date_trunc('month', date)::DATE AS txn_month, count(transaction_id) AS n, sum(CAST(amount AS DECIMAL(38, 2))) AS value
  FROM known WHERE amount > 0 AND NOT isnan(amount) AND date IS NOT NULL GROUP BY ALL
),
numbered AS (SELECT *, row_number() OVER (ORDER BY report_month) AS nth FROM reports)
SELECT t.report_month, t.txn_month, t.n, CAST(t.value AS DOUBLE), CAST(t.value - p.value AS DOUBLE)
FROM trend t JOIN numbered r USING (report_month)
LEFT JOIN numbered b ON b.nth = r.nth - 1 LEFT JOIN trend p ON p.report_month = b.report_month AND p.txn_month = t.txn_month
"""
)
