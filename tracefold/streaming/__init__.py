"""Structured Streaming jobs: landing export records and the live capture."""
