"""Readers and writers for trip text files, Parquet tables and CSV reports."""
