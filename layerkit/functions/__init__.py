"""Column expressions; all run inside Spark's generated code, with no Python per row."""
