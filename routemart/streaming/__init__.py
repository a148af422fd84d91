"""Structured Streaming jobs that update tables as exports arrive.

Exports can arrive weeks late and must never be dropped, so a watermark could never evict state.
These jobs therefore keep their state in the date-partitioned tables themselves rather than in
the executors' state store. Each job takes streaming DataFrames and a store, and returns the
started query.
"""
