"""Incremental ingest of landed files and incrementally maintained daily facts."""
