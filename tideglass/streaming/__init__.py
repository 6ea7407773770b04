"""Structured Streaming jobs.

No job uses a watermark to drop late data, because pings that arrive hours late must still be counted.
Per-key aggregates are kept in Spark's state store, where watermarks only fire timers and evict state.
When a result depends on the raw ping history, those pings are stored in a table partitioned by day,
and each micro-batch reads only the hours that it affects.
"""
