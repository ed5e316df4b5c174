"""Batch queries and jobs. Each takes a Spark session and a source, and returns a DataFrame.

A ``.sql`` file next to a query is its reference implementation in DuckDB SQL, written for clarity rather than
scale. The tests check that both return the same result.
"""
