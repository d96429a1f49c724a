"""Structured Streaming jobs that incrementally maintain tables as updates and downloads arrive."""
