"""DataFrame-to-DataFrame analytics over bar series."""
