"""Column expression helpers, composed entirely of built-in Spark functions."""
