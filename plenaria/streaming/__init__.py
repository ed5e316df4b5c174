"""Structured Streaming jobs that apply business rules and update running aggregates as rows arrive.

Every stream is a :class:`~plenaria.streaming.job.StreamJob`, whose ``start`` method consumes a live inbox. The
corresponding ``stream_*`` function replays a stored table through the same stream and returns the final result.

Stateful streams run without adaptive query execution (AQE). Spark's state store is therefore used only for
deduplication, and all joins run per micro-batch, where AQE can split skewed keys as they appear.
"""
