"""Structured Streaming jobs over the gate log."""
