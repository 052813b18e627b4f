"""DataFrame-to-DataFrame steps of the trip jobs."""
