"""Sliding windows over the archive: backfills, timelines and the impact of late data."""
