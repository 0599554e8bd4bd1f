"""Column expressions shared by every report: rounding, bands, roll-ups, formats, quantiles."""
