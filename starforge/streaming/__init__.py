"""Structured Streaming loads: yearly drops arriving as files, applied exactly once."""
