"""Structured Streaming jobs that incrementally update curated tables."""
