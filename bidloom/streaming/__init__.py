"""Streaming queries that update mart tables with exactly-once semantics, without dropping late data."""
