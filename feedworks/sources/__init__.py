"""Readers: stored tables, text and JSON files, CSV, envelopes and paged APIs."""
