"""Structured Streaming jobs: continuous graph load, running counts and
profile lookups answered as requests arrive."""
