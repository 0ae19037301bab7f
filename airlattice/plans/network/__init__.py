"""Analyses of the route networks."""
