"""Structured Streaming jobs: running balances, audit rows and like counts."""
