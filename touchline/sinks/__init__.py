"""Sinks that write attributions to a search index."""
