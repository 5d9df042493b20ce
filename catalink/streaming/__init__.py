"""Incremental and streaming linkage."""
