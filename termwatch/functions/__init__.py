"""Column expressions composed of built-in Spark functions only, with no Python UDFs."""
