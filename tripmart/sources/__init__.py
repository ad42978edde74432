"""Readers and writers: Parquet, CSV, JDBC, the lake, raw and catalog tables."""
