"""Structured Streaming jobs with checkpointed state and exactly-once batch output."""
