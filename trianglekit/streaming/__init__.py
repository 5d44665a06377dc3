"""Structured Streaming jobs over the edge feed and over arriving edge-list files."""
