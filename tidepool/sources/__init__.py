"""Readers: Parquet tables, raw text lines, message topics and scheduler event logs."""
