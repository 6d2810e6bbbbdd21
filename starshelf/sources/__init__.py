"""I/O for Parquet tables, text file deliveries, idempotent commits and scratch storage."""
