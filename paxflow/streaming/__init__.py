"""Structured Streaming jobs: finalization with per-partition clocks, running results,
missing types, board ingestion and the capacity table."""
