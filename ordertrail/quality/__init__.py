"""Data quality checks, profiling, cleansing and reconciliation."""
