"""Approximate reports built on mergeable sketches, for when exact distinct counts and quantiles are too expensive."""
