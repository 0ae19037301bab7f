"""Build and publish route graphs."""
