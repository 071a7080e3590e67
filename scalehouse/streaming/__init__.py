"""Structured Streaming jobs over the weigh-in landing folder."""
