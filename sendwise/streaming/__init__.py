"""Structured Streaming ingestion, upserts and scoring."""
