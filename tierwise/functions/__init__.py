"""Column expressions for monetary amounts, pair counts, strict number parsing and SQL literals."""
