"""Readers and writers: Parquet tables, JSON batch files, feed documents and the table store."""
