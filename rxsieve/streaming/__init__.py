"""Structured Streaming monitors over claim messages."""
