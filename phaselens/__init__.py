"""Spark jobs that analyze parallel file system usage from a trace of I/O phases."""

__version__ = "0.1.0"
