"""Readers for landed inputs: webhook posts and vendor feeds."""
