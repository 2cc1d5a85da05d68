"""DataFrame transformations not built into Spark, shared by batch and streaming jobs."""
