"""Streaming jobs over stored audit findings."""
