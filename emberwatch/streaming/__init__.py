"""Structured Streaming ingestion of telemetry and forecast replies."""
