"""Maintenance of the market table and its aggregates for duplicate, late-arriving and updated rows."""
