"""Structured Streaming versions of the lake loads and running reports."""
