"""Structured Streaming versions of the jobs.

Late data is never dropped, so there are no watermarks. Small state (one row per city or 15-minute
window) lives in Spark's state store. State that grows with the history lives in date-partitioned
tables, and each micro-batch reads only the partitions it affects.
"""
