"""Declared schemas of the raw tables, readers for them and a Parquet store."""
