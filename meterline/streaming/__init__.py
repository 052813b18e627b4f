"""Structured Streaming versions of the cleaning, counting and loading jobs."""
