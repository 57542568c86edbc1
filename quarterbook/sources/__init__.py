"""Readers and writers: Parquet tables, ZIP archives, delimited files, JSON and JDBC."""
