"""Readers: raw Parquet tables, JSON/CSV file trees, raw text lines."""
