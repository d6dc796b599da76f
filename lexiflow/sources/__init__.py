"""Readers and writers: Parquet tables, text files, station logs and document collections."""
