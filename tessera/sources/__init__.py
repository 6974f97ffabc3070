"""Readers and ingest jobs for the raw input tables."""
