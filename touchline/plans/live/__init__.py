"""Streaming jobs that keep dashboards, alerts and lookup tables up to date."""
