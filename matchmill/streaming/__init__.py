"""Structured Streaming jobs, and functions that run each of them over a stored backlog."""
