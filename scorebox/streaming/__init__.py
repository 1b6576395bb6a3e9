"""Streaming jobs that update tables as new files and rows arrive."""
