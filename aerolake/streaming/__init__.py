"""Restartable Structured Streaming stages."""
