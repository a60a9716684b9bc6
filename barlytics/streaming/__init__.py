"""Structured Streaming jobs: bar upsert, file ingest, run counts, live snapshot."""
