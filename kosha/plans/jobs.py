"""Named jobs over a folder of Parquet tables: each takes ``(spark, tables_dir)``.

These are the entry points a scheduler or notebook calls. Each reads the tables it needs
with a declared schema and returns a lazy DataFrame (some first compute a table-wide number,
such as the amount fence, with a small action). Jobs that publish files write under the
session's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kosha.config import DEFAULT_CONFIG, ReportConfig
from kosha.plans import daily_report, intake
from kosha.plans import risk_history as risk_runs
from kosha.operators import anomalies, approx, customers, features, forecast, merchants, profiles, profiling, quality, reports, risk
from kosha.session import run_dir, stored
from kosha.sources import landing, tables
from kosha.streaming import backfill, revisions, spending
from kosha.streaming import drops as drops_state

# ---------------------------------------------------------------------------------------------
# Shared stages


def raw_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.history(spark, tables_dir)


def clean_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.clean_transactions(raw_history(spark, tables_dir))


def stored_clean_history(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """The clean rows as a table, for jobs that read them several times; all columns if none are named."""
    return stored(clean_history(spark, tables_dir).select(*(columns or "*")), "clean-rows")


def enriched_history(spark: SparkSession, tables_dir: str, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Clean rows with every derived feature and flag (no model score)."""
    clean = stored_clean_history(spark, tables_dir)
    fence = anomalies.upper_fence_value(clean, config)
    return features.enrich(clean, fence, config)


def scored_history(spark: SparkSession, tables_dir: str, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    return with_features(clean_history(spark, tables_dir), config)


def with_features(clean: DataFrame, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Clean rows with every feature and flag but the amount anomaly (which needs the fence).

    Unused feature columns cost nothing: Catalyst prunes them from the projection.
    """
    df = clean.withColumns(features.calendar_columns()).withColumns(features.segment_columns())
    df = df.withColumn("payment_method", features.payment_method())
    return features.with_scores(df, features.max_income(clean), config)


# ---------------------------------------------------------------------------------------------
# Cleaning and audit


def clean_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_history(spark, tables_dir)


def load_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.load_stats(raw_history(spark, tables_dir))


def duplicate_id_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_id_count(raw_history(spark, tables_dir))


def dedup_loss_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.dedup_loss(raw_history(spark, tables_dir))


def city_spelling_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.city_spellings(clean_history(spark, tables_dir))


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.quality_report(raw_history(spark, tables_dir), DEFAULT_CONFIG)


def client_first_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.client_first_profile(clean_history(spark, tables_dir))


def client_attribute_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.client_attribute_conflicts(clean_history(spark, tables_dir))


def profile_at_transaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each transaction with the client profile known on its date."""
    return customers.profile_at_transaction(raw_history(spark, tables_dir), clean_history(spark, tables_dir))


def city_name_lookalikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rare city names that may be misspelt commoner ones, for a person to confirm."""
    return merchants.city_lookalikes(clean_history(spark, tables_dir).select("merchant_city", "merchant_state"))


def merchant_bundles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merchants that many clients use together."""
    return merchants.merchant_bundles(clean_history(spark, tables_dir))


def client_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many clients stay active in the months after their first transaction."""
    return customers.client_retention(clean_history(spark, tables_dir))


# ---------------------------------------------------------------------------------------------
# Row features


def calendar_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean = clean_history(spark, tables_dir)
    cols = features.calendar_columns()
    return clean.select("row_seq", *[v.alias(k) for k, v in cols.items()])


def customer_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean = clean_history(spark, tables_dir)
    return clean.select("row_seq", *[v.alias(k) for k, v in features.segment_columns().items()])


def debt_to_income(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean = clean_history(spark, tables_dir)
    return clean.select("row_seq", features.debt_to_income().alias("debt_to_income"))


def payment_method(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean = clean_history(spark, tables_dir)
    return clean.select("row_seq", features.payment_method().alias("payment_method"))


def financial_health_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scored_history(spark, tables_dir).select("row_seq", "financial_health_score", "health_tier")


def savings_capacity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scored_history(spark, tables_dir).select(
        "row_seq", "monthly_income", "monthly_debt_emi", "savings_capacity", "savings_segment"
    )


def tier_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.tier_counts(scored_history(spark, tables_dir))


# ---------------------------------------------------------------------------------------------
# Anomalies


def amount_iqr_fence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return anomalies.amount_iqr_fence(stored(clean_history(spark, tables_dir).select("amount"), "amounts"))


def large_transaction_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean = stored(clean_history(spark, tables_dir).select("row_seq", "amount"), "amounts")
    fence = anomalies.upper_fence_value(clean)
    return clean.select("row_seq", "amount", features.anomaly_label(fence).alias("txn_anomaly"))


def financial_stress_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean = clean_history(spark, tables_dir)
    dti = features.debt_to_income()
    return clean.select("row_seq", features.stress_flag(dti=dti).alias("financial_stress_flag"))


def at_risk_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return anomalies.at_risk_alerts(scored_history(spark, tables_dir))


def anomaly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return anomalies.anomaly_counts(enriched_history(spark, tables_dir))


# ---------------------------------------------------------------------------------------------
# KPIs and summaries


def kpi_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.kpi_values(with_features(stored_clean_history(spark, tables_dir)))


def kpi_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.kpi_summary(kpi_values(spark, tables_dir), DEFAULT_CONFIG)


def city_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.city_performance(scored_history(spark, tables_dir))


def income_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.income_segments(scored_history(spark, tables_dir))


def credit_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.credit_analysis(scored_history(spark, tables_dir))


def monthly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monthly_trend(clean_history(spark, tables_dir))


def age_group_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.age_group_analysis(scored_history(spark, tables_dir))


def financial_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.financial_health(scored_history(spark, tables_dir))


def savings_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.savings_segments(scored_history(spark, tables_dir))


def segment_drilldown(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish every combination of client segments as one report table."""
    path = os.path.join(out_dir or run_dir(spark, "segments"), "segment_drilldown")
    daily_report.write_table(customers.segment_drilldown(with_features(stored_clean_history(spark, tables_dir))), path, small=True)
    return spark.read.parquet(path)


def savings_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.savings_by_city(scored_history(spark, tables_dir))


def stressed_clients_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.stressed_clients_by_city(at_risk_alerts(spark, tables_dir))


# ---------------------------------------------------------------------------------------------
# Profiling of the raw table


def dataset_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.dataset_overview(raw_history(spark, tables_dir))


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.column_profile(raw_history(spark, tables_dir))


def duplicate_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.duplicate_row_count(raw_history(spark, tables_dir))


def preview_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.preview(raw_history(spark, tables_dir), 5)


def describe_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.describe(raw_history(spark, tables_dir))


def value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.value_counts(raw_history(spark, tables_dir), ["gender", "use_chip"])


def top_cities_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.top_k_values(raw_history(spark, tables_dir), ["merchant_city", "merchant_state"], 10)


def age_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.age_range(raw_history(spark, tables_dir))


def histograms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.histograms(raw_history(spark, tables_dir))


def column_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.column_means(raw_history(spark, tables_dir))


def category_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.category_shares(raw_history(spark, tables_dir))


def monthly_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.monthly_volume(raw_history(spark, tables_dir))


def city_credit_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.city_ranking(raw_history(spark, tables_dir), "credit_score", "avg_credit_score")


def city_income_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.city_ranking(raw_history(spark, tables_dir), "yearly_income", "avg_yearly_income")


def card_count_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.card_count_distribution(raw_history(spark, tables_dir))


def amount_by_payment_method(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.amount_by_payment_method(raw_history(spark, tables_dir))


def exploration_summary_export(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Profile the raw table, write the eighteen metrics as one CSV file, return them."""
    summary = profiling.eda_summary(raw_history(spark, tables_dir))
    target = out_path or os.path.join(run_dir(spark, "exploration"), "eda_summary")
    rows = summary.collect()  # eighteen rows by construction
    small = spark.createDataFrame(rows, summary.schema)
    profiling.write_summary_csv(small, target)
    return small


# ---------------------------------------------------------------------------------------------
# Stress-risk model


def risk_training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    return risk.training_set(scored_history(spark, tables_dir))


def risk_holdout_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return risk.holdout_split(risk_training_set(spark, tables_dir))


def risk_rows(spark: SparkSession, tables_dir: str, *more: str, config: ReportConfig = DEFAULT_CONFIG) -> DataFrame:
    """Clean rows with the scores and flags, and of their other columns only what the risk model's jobs read.

    Deduplication moves whole rows, so the columns it doesn't have to carry save most of its work.
    """
    clean = stored_clean_history(spark, tables_dir, *risk.ROW_COLUMNS, *more)
    return features.with_scores(clean, features.max_income(clean), config)


def trained_model(spark: SparkSession, tables_dir: str, config: ReportConfig = DEFAULT_CONFIG):
    """``(scored rows, training rows, fitted model)`` for the history in ``tables_dir``."""
    scored = risk_rows(spark, tables_dir, config=config)
    training = risk.training_set(scored)
    return scored, training, risk.fit(training, config)


def risk_model_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the forest; describe it per feature (importance, trees, depth, nodes, rows)."""
    _, training, model = trained_model(spark, tables_dir)
    train_rows = training.where(~risk.held_out()).count()
    rows = risk.feature_importances(model, train_rows)
    return spark.createDataFrame(
        rows,
        "feature string, importance double, num_trees int, max_depth int, total_nodes int, train_rows long",
    )


def risk_model_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, training, model = trained_model(spark, tables_dir)
    return risk.accuracy(model, training)


def risk_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    scored, _, model = trained_model(spark, tables_dir)
    return risk.score(model, scored).select("row_seq", "churn_probability")


def risk_model_reload(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Save the fitted model, load it back and score every clean row with the copy."""
    scored, _, model = trained_model(spark, tables_dir)
    path = model_path or os.path.join(run_dir(spark, "risk-model"), "model")
    risk.save(model, path)
    return risk.score(risk.load(path), scored).select("row_seq", "churn_probability")


def churn_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    scored, _, model = trained_model(spark, tables_dir)
    return risk.client_risk(risk.score(model, scored))


def risk_label_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return risk.label_counts(churn_prediction(spark, tables_dir))


def risk_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return risk.overview(churn_prediction(spark, tables_dir))


def client_risk_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The client risk of a daily report after each drop day; runs that are there already stay."""
    path = os.path.join(out_dir or run_dir(spark, "risk-history"), "client_risk_history")
    drops = tables.drops(spark, tables_dir)
    merged = stored(backfill.merged_history(raw_history(spark, tables_dir), drops), "merged-history")
    risk_runs.run_missing_days(merged, [r.drop_date for r in drops.select("drop_date").distinct().collect()], path)
    return risk_runs.risk_history(spark, path)


# ---------------------------------------------------------------------------------------------
# Daily drops


def _drop_ledger(spark: SparkSession, tables_dir: str, state_dir: str | None, *parts: str) -> drops_state.DropLedger:
    ledger = drops_state.DropLedger(spark, state_dir or run_dir(spark, "drops"), parts=parts)
    ledger.bootstrap(raw_history(spark, tables_dir))
    return ledger


def _streamed_ledger(
    spark: SparkSession,
    tables_dir: str,
    state_dir: str | None,
    parts: tuple[str, ...] = (),
    after_batch: Callable[[drops_state.DropLedger, int], None] = lambda ledger, batch_id: None,
) -> drops_state.DropLedger:
    """Bootstrap from the history, then stream the drop table through the ledger."""
    ledger = _drop_ledger(spark, tables_dir, state_dir, *parts)
    drops_state.run_stream(
        spark,
        ledger,
        tables.table_path(tables_dir, tables.DROP_TABLE),
        os.path.join(ledger.dir, "_stream_checkpoint"),
        after_batch=after_batch,
    )
    return ledger


def history_drop_merge(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Merge the drop days into the clean history in date order; return the merged history."""
    ledger = _drop_ledger(spark, tables_dir, state_dir)
    drops_state.merge_by_day(ledger, tables.drops(spark, tables_dir))
    return ledger.history()


def drop_merge_compaction(spark: SparkSession, tables_dir: str, state_dir: str | None = None, open_days: int = 10) -> DataFrame:
    """Merge the drop days, folding them into the base after every ``open_days``; return the history.

    However many drops have arrived, no merge and no reader meets more unfolded ones than that.
    """
    ledger = _drop_ledger(spark, tables_dir, state_dir)
    drops_state.merge_by_day(ledger, tables.drops(spark, tables_dir), open_days)
    return ledger.history()


def stream_dedup_drops(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    return _streamed_ledger(spark, tables_dir, state_dir).arrivals()


def stream_monthly_trend(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    return _streamed_ledger(
        spark, tables_dir, state_dir, ("trend_parts", "trend_clients"), lambda ledger, batch_id: ledger.publish(batch_id, ("trend_table",))
    ).published("trend_table", ["year", "month"])


def stream_stressed_clients(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    return _streamed_ledger(
        spark, tables_dir, state_dir, ("stressed_parts",), lambda ledger, batch_id: ledger.publish(batch_id, ("stressed_table",))
    ).published("stressed_table", ["client_id"])


def drop_quality_audit(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    return _streamed_ledger(spark, tables_dir, state_dir).audit()


def stream_spending_alerts(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Stream the drops; alert on amounts far above what the client spent before."""
    ledger = _streamed_ledger(spark, tables_dir, state_dir, ("client_totals",), spending.write_alerts)
    return spending.spending_alerts(ledger)


def stream_spending_sprees(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Stream the drops; group each client's transactions into sprees, late ones included."""
    return spending.spending_sprees(_streamed_ledger(spark, tables_dir, state_dir, ("spree_parts",)))


def trailing_amount_fence(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Per day, the amount fence of the 30 days up to it, and the day's rows above it."""
    ledger = _drop_ledger(spark, tables_dir, state_dir, "amount_sketches")
    drops_state.merge_by_day(ledger, tables.drops(spark, tables_dir))
    return spending.with_large_rows(spending.trailing_fences(ledger), ledger.history())


def client_monthly_statement(
    spark: SparkSession, tables_dir: str, state_dir: str | None = None, out_dir: str | None = None, as_of: dt.date = dt.date(2025, 12, 1)
) -> DataFrame:
    """Merge the drop days, then publish every client's monthly statements before ``as_of``."""
    ledger = _drop_ledger(spark, tables_dir, state_dir, "client_months")
    drops_state.merge_by_day(ledger, tables.drops(spark, tables_dir))
    path = os.path.join(out_dir or run_dir(spark, "statements"), "client_monthly_statement")
    daily_report.write_table(spending.monthly_statements(ledger, as_of), path)
    return spark.read.parquet(path)


def monthly_trend_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each month's figures changed from one month-end report to the next."""
    drops = tables.drops(spark, tables_dir).drop("drop_date")
    return revisions.monthly_trend_revisions(raw_history(spark, tables_dir).unionByName(drops))


def report_backfill_by_drop_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return backfill.kpis_by_drop_day(raw_history(spark, tables_dir), tables.drops(spark, tables_dir))


# ---------------------------------------------------------------------------------------------
# Landed CSV files


def _loaded_landing(spark: SparkSession, tables_dir: str, table_dir: str | None) -> landing.LandingLoader:
    """Load the landed files that ``table_dir`` does not hold yet."""
    loader = landing.LandingLoader(spark, table_dir or run_dir(spark, "landing"))
    loader.load(tables.landing_lines(spark, tables_dir))
    return loader


def landing_csv_ingest(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """Load the landed files into a typed table; return its rows."""
    return _loaded_landing(spark, tables_dir, table_dir).rows()


def landing_quarantine(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """Load the landed files; return the lines that could not be parsed."""
    return _loaded_landing(spark, tables_dir, table_dir).quarantine()


def landing_file_manifest(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """Load the landed files; return the manifest of all loaded ones."""
    return _loaded_landing(spark, tables_dir, table_dir).loaded_files()


# ---------------------------------------------------------------------------------------------
# The daily report and its parts


def transaction_data_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish every clean row with all features, flags and its risk score, by year and month."""
    out = out_dir or run_dir(spark, "transaction-data")
    scored, _ = daily_report.train_and_score(enriched_history(spark, tables_dir), os.path.join(out, "risk_model"))
    path = os.path.join(out, "transaction_data")
    daily_report.write_detail(scored.select(*daily_report.DETAIL_COLUMNS), path)
    return daily_report.read_detail(spark, path)


def run_metrics(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append the counts of each stage of this run to the metrics table; return them."""
    raw = raw_history(spark, tables_dir)
    deduped = stored(quality.dedup_keep_first(raw), "first-rows")
    enriched = daily_report.enrich_clean(deduped.where(quality.valid_amount()))
    path = os.path.join(out_dir or run_dir(spark, "metrics"), "run_metrics")
    return daily_report.append_metrics(daily_report.run_metrics(raw, deduped, enriched), path)


def daily_savings_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the daily report end to end; return the row count of each published table."""
    out = out_dir or run_dir(spark, "daily-report")
    return daily_report.run_daily_report(spark, raw_history(spark, tables_dir), out, DEFAULT_CONFIG)


def risk_model_train_and_score(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train, evaluate, save, score and publish the client risk table; return its rows."""
    out = out_dir or run_dir(spark, "risk")
    scored, _ = daily_report.train_and_score(risk_rows(spark, tables_dir), os.path.join(out, "risk_model"))
    path = os.path.join(out, "churn_prediction")
    daily_report.write_table(risk.client_risk(scored), path)
    return spark.read.parquet(path).orderBy(F.col("churn_probability").desc_nulls_last(), F.col("client_id"))


def full_intake_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the daily report over all three feeds; return where each feed's rows went."""
    config = dataclasses.replace(DEFAULT_CONFIG, as_of=dt.datetime(2025, 12, 1))
    return intake.run_full_intake(
        spark,
        raw_history(spark, tables_dir),
        tables.drops(spark, tables_dir),
        tables.landing_lines(spark, tables_dir),
        out_dir or run_dir(spark, "full-intake"),
        config,
    )


def next_month_stress_forecast(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Forecast each client's stress for the month after the last full one.

    Publishes the forecast beside what then happened, its quality, and the fitted model.
    """
    out = out_dir or run_dir(spark, "stress-forecast")
    month = forecast.last_full_month()
    enriched = risk_rows(spark, tables_dir, "date")
    model = forecast.fit(enriched, month)
    if model:
        risk.save(model, os.path.join(out, "model"))
    merged = backfill.merged_history(raw_history(spark, tables_dir), tables.drops(spark, tables_dir))
    path = os.path.join(out, "forecast")
    daily_report.write_table(forecast.with_outcome(forecast.forecast(model, enriched, month), merged, month), path)
    published = spark.read.parquet(path)
    daily_report.write_table(forecast.forecast_quality(published), os.path.join(out, "forecast_quality"), small=True)
    return published


# ---------------------------------------------------------------------------------------------
# Approximate variants (opt-in)


def approx_amount_fence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return anomalies.approx_amount_fence(clean_history(spark, tables_dir))


def approx_amount_deciles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.amount_deciles(clean_history(spark, tables_dir))


def approx_unique_clients_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.unique_clients_by_month(clean_history(spark, tables_dir))


def approx_top_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.top_cities(clean_history(spark, tables_dir))
