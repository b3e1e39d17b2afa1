"""Batch jobs. Each reads its input, applies operators or models, and writes the result."""
