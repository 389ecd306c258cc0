"""Structured Streaming forms of event intake and order state."""
