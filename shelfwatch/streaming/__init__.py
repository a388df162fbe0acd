"""Structured Streaming jobs that incrementally update tables as lists arrive."""
