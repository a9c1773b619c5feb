"""Structured Streaming ingestion of the raw feeds into curated tables."""
