"""Structured Streaming jobs with exactly-once, restartable upsert sinks."""
