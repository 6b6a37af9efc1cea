"""Ingest JSON files from the landing zone into the raw zone."""
