"""Structured Streaming jobs: feed ingest, running statistics, late counts, request answering."""
