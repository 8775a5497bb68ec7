"""Data mart transformations: functions that take and return DataFrames without writing output."""
