"""Structured Streaming jobs over the vendor feed of daily bars."""
