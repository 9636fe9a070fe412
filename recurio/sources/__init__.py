"""Declared table schemas, readers and output locations."""
