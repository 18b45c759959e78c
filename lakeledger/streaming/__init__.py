"""Continuous ingestion of landed records with Structured Streaming."""
