"""Data I/O: schemas, Parquet tables, CSV exports, shared scratch storage and restart-safe tables."""
