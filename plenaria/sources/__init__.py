"""Data sources and sinks: input tables, typed requests, scratch storage and job output."""
