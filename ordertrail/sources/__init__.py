"""Readers for Parquet tables, CSV deliveries and document collections."""
