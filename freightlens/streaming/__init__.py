"""Structured Streaming jobs over the raw telemetry messages."""
