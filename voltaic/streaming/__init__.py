"""Structured Streaming jobs with checkpoints, for incremental runs."""
