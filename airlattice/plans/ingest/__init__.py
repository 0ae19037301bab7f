"""Ingest published archives and landing-zone files into the market table."""
