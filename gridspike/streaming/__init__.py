"""Structured Streaming jobs: landed price lines and weather replies as they land."""
