"""Readers and writers: Parquet tables, SQL sources, CSV files and a read-through cache."""
