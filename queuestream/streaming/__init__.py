"""Structured Streaming: the consumer runner, batch handlers and stateful stream jobs."""
