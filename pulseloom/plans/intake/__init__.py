"""Ingestion of device posts: validation, labelling, logging and batching."""
