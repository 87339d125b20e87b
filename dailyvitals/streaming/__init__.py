"""Structured Streaming ingest of day records and CSV files, and views
kept current as records arrive."""
