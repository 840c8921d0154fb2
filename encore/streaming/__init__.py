"""Structured Streaming jobs that keep per-track and per-user state current as
train rows arrive."""
