"""Readers and writers: parquet tables, citation XML, vocabulary CSV,
annotation CSV and report CSV. Paths are any URI Spark's file layer accepts."""
