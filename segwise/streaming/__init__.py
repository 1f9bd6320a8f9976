"""Continuously maintained results: Structured Streaming queries and batch merges."""
