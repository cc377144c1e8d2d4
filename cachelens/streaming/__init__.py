"""Structured Streaming jobs over capture lines."""
