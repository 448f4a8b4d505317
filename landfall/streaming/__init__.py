"""Structured Streaming loads: watched folders and message subscriptions."""
