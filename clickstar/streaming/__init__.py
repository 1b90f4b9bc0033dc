"""Structured Streaming jobs that consume the topic. Late events are never dropped."""
