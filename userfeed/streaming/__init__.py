"""Structured Streaming jobs over the delivery stream."""
