"""Structured Streaming jobs. Each processes the available files and can resume from its checkpoint.

Late data is always accepted, so there are no watermarks. Spark's state store holds only aggregates
whose cardinality is bounded by the dimensions; state that grows with the feed is kept in warehouse
tables.
"""
