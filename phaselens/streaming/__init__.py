"""Structured Streaming jobs that incrementally update tables as trace data arrives.

Phases can arrive weeks late and out of order, so no job uses a watermark and no row is ever dropped.
Long-lived state is stored in tables, and each micro-batch reads only the partitions it affects.
"""
