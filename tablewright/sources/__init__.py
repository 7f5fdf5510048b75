"""Declared schemas, table reads and writes, and bulk loads."""
