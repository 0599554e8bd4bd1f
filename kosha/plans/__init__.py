"""End-to-end jobs: named entry points, the daily report and its published tables."""
