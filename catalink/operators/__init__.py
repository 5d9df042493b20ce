"""DataFrame operators used by the linkage jobs."""
