"""Structured Streaming jobs: file streams merged into state and tables, batch by batch."""
