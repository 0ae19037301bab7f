"""Readers for Parquet tables, directory trees, CSV files, zip archives, websites and databases."""
