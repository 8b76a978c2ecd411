"""Readers and writers for external sources and sinks."""
