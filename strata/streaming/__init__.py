"""Structured Streaming jobs: incremental extract ingest, streaming fact, running checks."""
