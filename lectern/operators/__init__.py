"""DataFrame-to-DataFrame operators of the consultation jobs."""
