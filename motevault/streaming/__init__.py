"""Structured Streaming jobs that read landing directories and incrementally update tables."""
