"""DataFrame-to-DataFrame steps of the load."""
