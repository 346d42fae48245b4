"""Column expressions: each function maps columns to a column."""
