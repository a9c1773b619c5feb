"""Column -> Column building blocks. All are native Spark expressions (no UDFs)."""
