"""Storage layer: namespaces of Parquet tables that are published atomically."""
