"""Readers: Parquet tables, CSV and JSON files, raw text lines and streams."""
