"""Streaming jobs that incrementally update stored tables as transfers arrive."""
