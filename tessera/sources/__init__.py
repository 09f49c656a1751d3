"""Readers and writers: parquet tables, CSV, JDBC and CSV-over-URL."""
