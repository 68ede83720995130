"""Schemas and reserved ids for the trace tables.

A phase is the interval [start_us, end_us) together with the access patterns and jobs active during
it. Durations are microseconds, and timestamps are microseconds since 1970-01-01 UTC.
"""

from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampType,
)

IDLE = -1
NO_JOB = -1
PATTERN_COUNT = 22
KNOWN_PATTERNS = range(PATTERN_COUNT)

PHASE_SCHEMA = (
    StructType()
    .add("start_us", LongType())
    .add("end_us", LongType())
    .add("duration", LongType())
    .add("patterns", ArrayType(IntegerType()))
    .add("npatterns", IntegerType())
    .add("jobs", ArrayType(LongType()))
    .add("njobs", IntegerType())
    .add("days", ArrayType(StringType()))
    .add("ndays", IntegerType())
)
PHASE_KEY = ("start_us", "end_us")

ORIGIN_SCHEMA = StructType().add("file_name", StringType()).add("line_no", LongType())
TRACE_LINE_SCHEMA = StructType([*ORIGIN_SCHEMA]).add("line", StringType())
LOADED_PHASE_SCHEMA = StructType([*ORIGIN_SCHEMA, *PHASE_SCHEMA])
REJECTED_LINE_SCHEMA = StructType([*TRACE_LINE_SCHEMA]).add("reason", StringType())

_CHANGE_METADATA_SCHEMA = (
    StructType()
    .add("change_id", LongType())
    .add("received_at", TimestampType())
    .add("op", StringType())
)
CHANGE_SCHEMA = StructType([*_CHANGE_METADATA_SCHEMA, *PHASE_SCHEMA])

BATCH_JOB_SCHEMA = (
    StructType()
    .add("job_id", LongType())
    .add("user_name", StringType())
    .add("project", StringType())
    .add("queue", StringType())
    .add("app", StringType())
    .add("nodes", IntegerType())
    .add("wall_limit_s", IntegerType())
    .add("submitted_at", TimestampType())
    .add("started_at", TimestampType())
    .add("ended_at", TimestampType())
    .add("exit_code", IntegerType())
    .add("command", StringType())
)

IO_PATTERN_SCHEMA = (
    StructType()
    .add("pattern_id", LongType())
    .add("label", StringType())
    .add("direction", StringType())
    .add("interface", StringType())
    .add("layout", StringType())
    .add("access_order", StringType())
)

PATTERN_SEARCH_SCHEMA = (
    StructType()
    .add("search_id", LongType())
    .add("user_name", StringType())
    .add("targets", ArrayType(IntegerType()))
)
