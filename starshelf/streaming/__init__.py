"""Structured Streaming jobs that incrementally update tables from live ratings and crawls."""
