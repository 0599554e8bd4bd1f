"""Declared schemas and readers: Parquet tables and landed CSV text."""
