"""Structured Streaming ingestion of daily sales extract files."""
