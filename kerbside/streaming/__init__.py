"""Structured Streaming jobs: landed-file ingestion and incremental table maintenance."""
