"""Readers and writers: parquet tables, raw export CSV files, CSV output tables."""
