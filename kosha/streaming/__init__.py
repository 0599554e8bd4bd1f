"""Incremental merges of daily drop files, as micro-batch streams and per-day batches."""
