"""Structured Streaming jobs that keep cleaned tables current as rows land.

Each job is a streaming aggregation whose state (the current winner per key)
lives in Spark's checkpointed state store; every micro-batch appends the
changed keys to a Parquet change log, compacted into a snapshot at the end of
each run. A stopped job restarts from its checkpoint without losing or
double-counting rows.
"""
