"""Structured Streaming versions of the batch jobs, writing to the same table format."""
