"""Data exports to other systems: bulk files, databases and lists of test numbers."""
