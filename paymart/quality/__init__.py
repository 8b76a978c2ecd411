"""Data quality checks for the source (pre-load) and the warehouse (post-load)."""
