"""Readers and writers: parquet tables, raw CSV exports and the trusted-zone CSV."""
