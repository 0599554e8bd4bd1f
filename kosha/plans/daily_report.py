"""The daily savings report, end to end, and its published tables.

Order of work: read with a declared schema, clean, compute the two table-wide statistics,
enrich, train and score the risk model, then publish. The deduplicated rows are stored in the
shared folder (so a lost executor does not replay the dedup shuffle) and serve the clean rows,
the audit and the metrics; the detail table is written first and read back, so the eleven outputs and the model all share
one materialised lineage instead of re-running it per table.

Every table is replaced as a whole (``overwrite`` with static partition mode), so a rerun
after a stop leaves neither a partial nor a doubled table. ``as_of`` is a parameter.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kosha.config import DEFAULT_CONFIG, ReportConfig
from kosha.functions.numeric import share_pct
from kosha.operators import anomalies, features, quality, reports, risk
from kosha.plans.risk_history import record_run
from kosha.session import stored
from kosha.sources.schema import DERIVED_COLUMNS, TRANSACTION_COLUMNS

log = logging.getLogger("kosha.daily_report")

REPORT_TABLES = [
    "kpi_summary",
    "city_performance",
    "income_segments",
    "credit_analysis",
    "monthly_trend",
    "age_group_analysis",
    "financial_health",
    "savings_segments",
    "at_risk_alerts",
    "churn_prediction",
    "transaction_data",
]

DETAIL_COLUMNS = TRANSACTION_COLUMNS + DERIVED_COLUMNS + ["churn_probability"]

# Tables with one row per category (city, band, month, KPI): small enough for one file.
_SMALL_TABLES = {
    "kpi_summary",
    "city_performance",
    "income_segments",
    "credit_analysis",
    "monthly_trend",
    "age_group_analysis",
    "financial_health",
    "savings_segments",
}


def write_table(df: DataFrame, path: str, small: bool = False) -> None:
    """Replace the table at ``path`` as a whole."""
    out = df.coalesce(1) if small else df
    out.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)


def write_detail(detail: DataFrame, path: str) -> None:
    """The detail table, partitioned by year and month.

    Range-partitioning on (year, month, row_seq) gives each task a contiguous slice, so a task
    writes into one or two month folders and files come out at a useful size, instead of
    every task writing a small file into every month.
    """
    (
        detail.repartitionByRange("year", "month", "row_seq")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("year", "month")
        .parquet(path)
    )


def read_detail(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*DETAIL_COLUMNS)


def enrich_clean(clean: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """All derived features and flags; the fence is computed first and inlined as a literal."""
    fence = anomalies.upper_fence_value(clean, config)
    log.info("amount upper fence: %s", fence)
    return features.enrich(clean, fence, config)


def train_and_score(
    enriched: DataFrame, model_path: str, config: ReportConfig = DEFAULT_CONFIG
) -> tuple[DataFrame, dict]:
    """Fit on the training side, log accuracy, save the model, score every row."""
    training = risk.training_set(enriched)
    model = risk.fit(training, config)
    acc = risk.accuracy(model, training, config).first().asDict()
    log.info(
        "risk model hold-out accuracy %.1f%% against a majority rate of %.1f%% (%d test rows)",
        acc["accuracy_pct"] or 0.0,
        acc["majority_pct"] or 0.0,
        acc["test_rows"],
    )
    risk.save(model, model_path)
    return risk.score(model, enriched), acc


def summary_tables(detail: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> dict[str, DataFrame]:
    """Every published table except the detail itself, computed from the detail table."""
    alerts = anomalies.at_risk_alerts(detail)
    return {
        "kpi_summary": reports.kpi_summary(reports.kpi_values(detail), config),
        "city_performance": reports.city_performance(detail),
        "income_segments": reports.income_segments(detail),
        "credit_analysis": reports.credit_analysis(detail),
        "monthly_trend": reports.monthly_trend(detail),
        "age_group_analysis": reports.age_group_analysis(detail),
        "financial_health": reports.financial_health(detail),
        "savings_segments": reports.savings_segments(detail),
        "at_risk_alerts": alerts,
        "churn_prediction": risk.client_risk(detail),
    }


def run_metrics(raw: DataFrame, deduped: DataFrame, enriched: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """The counts each stage reports, as ``(stage, metric, value)`` rows."""
    load = quality.load_stats(raw)
    audit = quality.audit_counts(raw, config, deduped).drop("raw_rows")
    tiers = reports.tier_counts(enriched)
    anomaly = anomalies.anomaly_counts(enriched)
    kpis = enriched.agg(
        share_pct(F.col("health_tier") == "Healthy").alias("healthy_pct"),
        share_pct(F.col("health_tier") == "At Risk").alias("at_risk_pct"),
    )
    one = load.crossJoin(audit).crossJoin(tiers).crossJoin(anomaly).crossJoin(kpis)
    metrics = [
        ("load", "raw_rows"),
        ("load", "raw_columns"),
        ("load", "distinct_clients"),
        ("clean", "duplicate_ids"),
        ("clean", "non_positive_amounts"),
        ("clean", "null_amounts"),
        ("clean", "invalid_credit_scores"),
        ("clean", "future_dated"),
        ("clean", "null_cells"),
        ("clean", "rows_removed"),
        ("clean", "rows_remaining"),
        ("features", "healthy_rows"),
        ("features", "at_risk_rows"),
        ("anomalies", "large_transactions"),
        ("anomalies", "stressed_rows"),
        ("kpis", "healthy_pct"),
        ("kpis", "at_risk_pct"),
    ]
    entries = [
        F.struct(F.lit(s).alias("stage"), F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
        for s, m in metrics
    ]
    return one.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def append_metrics(metrics: DataFrame, path: str, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Add the metrics of one run, stamped with its ``as_of``, to the table at ``path``; return them."""
    computed = metrics.sparkSession.createDataFrame(metrics.collect(), metrics.schema)  # seventeen rows
    as_of = quality.timestamp_literal(config.as_of)
    computed.withColumn("as_of", as_of).coalesce(1).write.mode("append").parquet(path)
    return computed


def run_daily_report(
    spark: SparkSession,
    raw: DataFrame,
    out_dir: str,
    config: ReportConfig = DEFAULT_CONFIG,
    deduped: DataFrame | None = None,
) -> DataFrame:
    """Publish the eleven report tables under ``out_dir``; return ``(table_name, row_count)``.

    A caller that has stored the deduplicated rows already passes them as ``deduped``.
    """
    deduped = stored(quality.dedup_keep_first(raw), "first-rows") if deduped is None else deduped
    enriched = enrich_clean(deduped.where(quality.valid_amount()), config)

    findings = quality.quality_report(raw, config, deduped)
    for r in findings.collect():  # at most eight rows
        log.info("data quality | %s %s %s", r["check"], r["action"], r["row_count"])
    write_table(findings, os.path.join(out_dir, "quality_report"), small=True)

    scored, _ = train_and_score(enriched, os.path.join(out_dir, "risk_model"), config)
    detail_path = os.path.join(out_dir, "transaction_data")
    write_detail(scored.select(*DETAIL_COLUMNS), detail_path)
    detail = read_detail(spark, detail_path)

    counts = []
    for name, df in summary_tables(detail, config).items():
        path = os.path.join(out_dir, name)
        write_table(df, path, small=name in _SMALL_TABLES)
        counts.append((name, spark.read.parquet(path).count()))
    counts.append(("transaction_data", detail.count()))
    record_run(spark.read.parquet(os.path.join(out_dir, "churn_prediction")), os.path.join(out_dir, "client_risk_history"), config.as_of)

    append_metrics(run_metrics(raw, deduped, detail, config), os.path.join(out_dir, "run_metrics"), config)

    order = {n: i for i, n in enumerate(REPORT_TABLES)}
    counts.sort(key=lambda kv: order[kv[0]])
    return spark.createDataFrame(counts, "table_name string, row_count long")
