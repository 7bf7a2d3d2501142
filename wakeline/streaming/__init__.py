"""Structured Streaming jobs. Each has its own checkpoint and can be stopped at any time."""
