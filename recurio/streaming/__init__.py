"""Structured Streaming jobs over the change feed and inbound rule lines."""
