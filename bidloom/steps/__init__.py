"""Standalone queries for each step of the two daily jobs, for tracing the lineage of a row or metric."""
