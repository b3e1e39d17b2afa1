"""Tests for the text operators. All texts, pages, vectors and PII in them are synthetic."""
