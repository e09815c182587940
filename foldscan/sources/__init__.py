"""Readers for term files and the event store."""
