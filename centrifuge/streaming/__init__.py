"""Structured Streaming jobs: scoring, daily counts, data quality and online centroid updates."""
