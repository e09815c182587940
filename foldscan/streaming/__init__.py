"""Structured Streaming jobs that incrementally update tables as edits and cells arrive."""
