"""Structured Streaming: file sources, checkpointed sinks and the stream jobs."""
