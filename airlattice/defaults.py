"""Default periods and carriers for jobs."""

YEARS = range(2010, 2020)
QUARTERS = (1, 2, 3, 4)
LATEST_YEAR = YEARS[-1]

# Codes of the five largest operating carriers, whose graphs are published by default.
MAJOR_CARRIERS = ("UA", "WN", "AA", "DL", "AS")
