"""Readers, line parsers, sinks and stored tables."""
