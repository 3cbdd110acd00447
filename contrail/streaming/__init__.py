"""Structured Streaming jobs over telemetry files arriving in a watched folder."""
