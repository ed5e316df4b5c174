"""Approximate queries using mergeable sketches, for feeds too large to aggregate exactly on every run."""
