"""Shared test utilities: synthetic databases, row-by-row reference models and comparison helpers."""
