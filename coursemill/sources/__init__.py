"""Readers and writers for Parquet, workbooks, CSV files, SQL databases and stored tables."""
