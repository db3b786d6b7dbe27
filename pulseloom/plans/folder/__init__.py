"""Auditing and maintenance of the JSON Lines folder published by ingestion."""
