"""Structured Streaming jobs that incrementally update the stored tables as quotes and closes arrive."""
