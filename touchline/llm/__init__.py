"""Text corpus preprocessing for language model training.

Operators take a DataFrame with ``doc_id`` and ``text`` columns. This package uses Touchline's shared helpers, but
nothing else in Touchline depends on it.
"""
