"""Structured Streaming jobs that keep serving tables current."""
