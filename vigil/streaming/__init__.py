"""Structured Streaming jobs over landing folders: ingest, validation, alerts, balances, freshness."""
