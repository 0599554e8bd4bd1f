"""DataFrame operators of the report: cleaning, features, anomalies, KPIs, profiling, risk."""
