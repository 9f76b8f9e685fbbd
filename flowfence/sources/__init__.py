"""Readers and writers: Parquet tables, the point store, text dumps, CSV files and JDBC."""
