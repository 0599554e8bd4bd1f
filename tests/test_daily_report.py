"""The daily report, run twice into one folder, against independent counts."""

from __future__ import annotations

import os

from helpers import duckdb_rows, normalised
from kosha.operators import anomalies, quality, reports
from kosha.plans import daily_report, jobs


def test_second_run_replaces_tables_and_appends_metrics(spark, sf_small, scratch):
    first = {r.table_name: r.row_count for r in jobs.daily_savings_report(spark, sf_small, scratch).collect()}
    again = {r.table_name: r.row_count for r in jobs.daily_savings_report(spark, sf_small, scratch).collect()}
    assert list(first) == daily_report.REPORT_TABLES and first == again

    table = lambda name: spark.read.parquet(os.path.join(scratch, name))
    clean = duckdb_rows(quality.CLEAN_ROWS_SQL + "SELECT count(*), count(DISTINCT client_id) FROM clean", sf_small)[0]
    assert (table("transaction_data").count(), table("churn_prediction").count()) == clean
    for name, sql in {
        "monthly_trend": reports.MONTHLY_TREND_SQL,
        "city_performance": reports.CITY_PERFORMANCE_SQL,
        "at_risk_alerts": anomalies.AT_RISK_ALERTS_SQL,
    }.items():
        assert normalised(table(name).collect()) == normalised(duckdb_rows(sql, sf_small))

    metrics = table("run_metrics")
    assert metrics.count() == 34 and metrics.distinct().count() == 17
    assert {r.value for r in metrics.where("metric = 'rows_remaining'").collect()} == {float(clean[0])}
