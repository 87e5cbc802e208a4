"""Column expressions. Each function maps input columns to an output column without a shuffle."""
