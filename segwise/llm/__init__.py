"""Training-data preparation on Spark: deduplication, quality, mixing, safety scans and sharding."""
