"""Sinks: load-partitioned catalog tables and text shards."""
