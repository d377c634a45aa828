"""Data sources with explicit schemas: Parquet, catalog tables, order files and JSON CDC messages."""
