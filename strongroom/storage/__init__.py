"""Idempotent Parquet table writers that never delete existing data."""
