"""Incremental ingestion of listing deliveries with Structured Streaming."""
