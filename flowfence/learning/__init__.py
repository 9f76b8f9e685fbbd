"""Jobs that learn expected counts, thresholds and scores from readings instead of fixed settings."""
