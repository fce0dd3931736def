"""Structured Streaming jobs that monitor an inbox directory and process new files exactly once."""
