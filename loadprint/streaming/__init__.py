"""Incremental updates to stored tables as new readings arrive, in batch or streaming mode."""
