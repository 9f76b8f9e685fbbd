"""DataFrame transformations that process all series in a table at once."""
