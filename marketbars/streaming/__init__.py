"""Structured Streaming ingestion of drop files as they arrive."""
