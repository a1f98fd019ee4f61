"""Structured Streaming versions of the silver layer and its rollups."""
