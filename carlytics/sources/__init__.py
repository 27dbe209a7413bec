"""Readers and writers: Parquet tables, CSV exports, text lines."""
