"""Reading and writing events: landed JSON-array files, JSON Lines with a
quarantine for bad lines, and the partitioned Parquet table."""
