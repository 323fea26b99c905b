"""General-purpose DataFrame operators not built into Spark: spatial joins, ordinals, connected components and more."""
