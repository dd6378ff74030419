"""Structured Streaming jobs: log ingest, window exports and the fraud monitor."""
