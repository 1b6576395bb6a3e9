"""Ingest uploaded files as raw documents and transform them into staging tables."""
