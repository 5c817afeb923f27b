"""Structured Streaming jobs: feed capture, log ingestion and incremental feature tables."""
