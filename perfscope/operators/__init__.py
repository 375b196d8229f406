"""DataFrame operators: normalization, dictionary, rollups, tags and timers."""
