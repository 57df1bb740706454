"""Structured Streaming versions of the cleaning, counting and feed jobs."""
