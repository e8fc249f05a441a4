"""Shared storage utilities: scratch space, and output that is published atomically and never overwritten."""
