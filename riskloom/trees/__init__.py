"""NumPy helpers that a Spark task applies to one batch or shard of rows."""
