"""Structured Streaming jobs over arriving loan and ledger files."""
