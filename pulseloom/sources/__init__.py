"""Readers for Parquet tables and JSON-lines folders. Schemas are explicit, never inferred."""
