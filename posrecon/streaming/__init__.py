"""Structured Streaming jobs: the request relay, holder file ingest and a live break monitor."""
