"""Parquet tables with atomic commits, and table maintenance."""
