"""Column expressions shared across jobs, composed entirely of Spark's built-in functions."""
