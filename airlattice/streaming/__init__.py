"""Structured Streaming jobs. None uses a watermark: market revisions can arrive years late and must not be dropped."""
