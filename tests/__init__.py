"""Tests for the holdshort library."""
