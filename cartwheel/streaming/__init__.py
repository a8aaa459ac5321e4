"""Structured Streaming jobs: silver refresh, deduplication, windowed counts, upserts."""
