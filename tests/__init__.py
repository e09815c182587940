"""Tests for the foldscan library."""
