"""Structured Streaming jobs: checkpointed, restartable, exactly-once output."""

__all__ = [
]
