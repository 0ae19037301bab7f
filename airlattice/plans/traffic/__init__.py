"""Reports on traffic, competition and fares."""
