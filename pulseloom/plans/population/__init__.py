"""Aggregate metrics across all patients."""
