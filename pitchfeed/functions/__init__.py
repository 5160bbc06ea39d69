"""Column functions built from native Spark expressions and shared by batch and streaming jobs."""
