"""Predefined queries and jobs. Each takes a session and a data directory and returns a DataFrame.

Jobs also write output, by default to a new directory under ``spark.checkpoint.dir``. The ``.sql``
files next to the code are reference implementations of each result and are not optimized for scale.
"""
