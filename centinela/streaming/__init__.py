"""Structured Streaming jobs over the notification message stream."""
