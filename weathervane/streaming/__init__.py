"""Structured Streaming jobs over a folder of landing files."""
