"""Readers and writers: delivered CSV files, Parquet datasets, catalog tables, CSV reports."""
