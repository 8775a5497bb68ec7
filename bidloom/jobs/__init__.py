"""Batch jobs. Each takes a mart and its input DataFrames, and commits its output atomically."""
