"""Batch pairing of typed clicks and registrations, and comparisons between pairing rules."""
