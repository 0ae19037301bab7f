"""Data quality checks on the loaded markets."""
