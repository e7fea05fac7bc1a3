"""Operators for preparing training text: near copies, languages, quality, tokens, wrappers."""
