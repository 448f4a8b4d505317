"""Batch loads and jobs over a folder of captured tables."""
