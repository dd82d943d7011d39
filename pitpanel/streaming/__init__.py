"""Structured Streaming forms of the event flattening and the label join."""
