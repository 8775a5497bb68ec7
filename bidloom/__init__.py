"""Spark jobs that build and analyse the reporting mart of an advertising exchange."""

__version__ = "0.1.0"
