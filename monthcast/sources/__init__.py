"""Readers and writers: Parquet tables, raw CSV lines, forecast CSV exports."""
