"""Data sources and sinks: input tables, the published mart and shared scratch storage."""
