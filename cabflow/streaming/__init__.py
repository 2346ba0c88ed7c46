"""Structured Streaming jobs over ride message topics."""
