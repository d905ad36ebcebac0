"""Structured Streaming jobs. Each runs in live or backlog mode and resumes from its checkpoint directory."""
