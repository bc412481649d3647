"""Readers and writers: Parquet, CSV, JDBC, scratch space and updatable tables."""
