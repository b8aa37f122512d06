"""DataFrame operators: geocoding, lookups, estimates, profiles, summaries."""
