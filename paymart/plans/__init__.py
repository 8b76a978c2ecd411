"""Warehouse jobs for the staging, detail and mart layers, and pipelines that span all three."""
