"""Readers and writers: Parquet tables and '::' delimited text files."""
