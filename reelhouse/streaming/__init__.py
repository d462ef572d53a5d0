"""Structured Streaming jobs over the rental, payment and feed change streams."""
