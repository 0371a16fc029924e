"""Structured Streaming forms of the item jobs: ingest and estimators."""
