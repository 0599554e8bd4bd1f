"""Plan shape: no Python UDF on the hot path, partial dedup before the shuffle, pruned scans."""

from __future__ import annotations

from kosha.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_clean_rows_limit_each_id_before_the_shuffle(spark, sf_small):
    plan = _plan(jobs.clean_transactions(spark, sf_small))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_reports_run_without_python(spark, sf_small):
    for job in (jobs.city_performance, jobs.kpi_values, jobs.at_risk_alerts, jobs.histograms, jobs.monthly_volume):
        plan = _plan(job(spark, sf_small))
        assert "PythonUDF" not in plan and "EvalPython" not in plan, job.__name__


def test_profiling_scan_reads_only_needed_columns(spark, sf_small):
    plan = _plan(jobs.card_count_distribution(spark, sf_small))
    assert "ReadSchema: struct<num_credit_cards:int>" in plan
