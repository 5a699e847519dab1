"""Readers and writers for the source files, the Parquet tables and the results."""
