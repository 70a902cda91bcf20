"""Column expressions. Each returns a native Spark Column (no Python UDFs)."""
