"""Data quality checks and profiling of the raw inputs, to run before building features."""
