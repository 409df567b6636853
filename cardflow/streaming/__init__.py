"""Structured Streaming jobs: topic ingest, bounded replay and stream aggregates."""
