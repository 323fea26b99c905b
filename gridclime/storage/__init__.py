"""Storage layer: the day-partitioned data lake and the warehouse of named tables."""
