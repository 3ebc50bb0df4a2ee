"""Structured Streaming jobs. Each returns a configured writer: choose a trigger, then start it.

Each job stores its progress in ``checkpoint`` under its output folder. On restart, Spark replays
the uncommitted batch. All sinks here are idempotent, so writing a batch twice is safe.
"""
