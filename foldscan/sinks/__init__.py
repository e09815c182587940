"""Idempotent writers: rerunning a job produces the same output."""
