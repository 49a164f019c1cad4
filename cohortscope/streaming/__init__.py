"""Structured Streaming jobs that incrementally update scores, profiles and metrics."""
