"""Structured Streaming jobs that keep the live store."""
