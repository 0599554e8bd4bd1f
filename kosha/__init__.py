"""kosha: customer-finance analytics on Spark.

Cleans and audits card-transaction history, scores financial health and savings capacity,
segments customers, flags outliers and financially stressed clients, trains and applies a
random-forest stress-risk model, profiles raw tables and publishes KPI and summary tables.
Everything is a DataFrame transformation or a ``pyspark.ml`` pipeline, so the same code runs
on a laptop and on a cluster.
"""

from kosha.config import DEFAULT_CONFIG, ReportConfig

__all__ = ["DEFAULT_CONFIG", "ReportConfig"]
