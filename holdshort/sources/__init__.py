"""Data sources and storage: exports, persisted tables and scratch space."""
