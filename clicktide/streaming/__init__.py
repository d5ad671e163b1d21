"""Structured Streaming jobs and shared utilities."""
