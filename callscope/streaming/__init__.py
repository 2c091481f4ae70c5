"""Structured Streaming jobs: the same transforms as the batch queries, run incrementally
with checkpointed state, sinks that survive restarts, and event-time windows."""
