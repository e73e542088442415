"""Approximate counts and quantiles from mergeable sketches, whose size does not grow with the data."""
