"""Streaming: the daily jobs driven by Structured Streaming over delivered dates."""
