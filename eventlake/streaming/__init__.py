"""Structured Streaming forms of the jobs: checkpointed, restartable, with idempotent sinks."""
