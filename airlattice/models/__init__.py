"""Models trained on the years before a cutoff year and evaluated on that year."""
