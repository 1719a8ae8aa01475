"""Structured Streaming jobs: checkpointed running aggregates and exactly-once incremental loads."""
