"""Structured Streaming: per-row keyed state, idempotent sinks, restart
policy and the streaming forms of the jobs."""
