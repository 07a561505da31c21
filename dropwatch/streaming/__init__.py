"""Structured Streaming jobs: ingest with partition clocks, windowed events, counts, delivery."""
