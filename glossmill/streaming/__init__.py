"""Restartable Structured Streaming jobs that process incoming files."""
