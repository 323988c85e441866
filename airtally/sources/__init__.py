"""Readers and writers for feed files, lookup tables, Parquet tables and report files."""
