"""Readers and writers for Parquet tables, CSV files, pixel files, word-vector files and submissions."""
