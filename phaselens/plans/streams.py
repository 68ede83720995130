"""Queries that replay a stored table through a streaming job in several batches, with a restart between them."""

from pyspark.sql import DataFrame, SparkSession

from phaselens.plans.presentation import stringify_arrays, resolve_output_folder
from phaselens.sources.tables import (
    read_pattern_searches,
    read_phase_feed,
    read_phase_lines,
    read_phases,
)
from phaselens.streaming.alerts import PatternWatch
from phaselens.streaming.ingest import FeedUpsert, TraceIngest
from phaselens.streaming.monitors import (
    FeedDelay,
    HourlyActivity,
    PatternShares,
    TopJobs,
)
from phaselens.streaming.sessions import JobSessions
from phaselens.streaming.sources import replay


def stream_trace_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest streaming trace text into a typed table, quarantine rejected lines, and summarise each file."""
    return replay(
        read_phase_lines(spark, data_dir),
        TraceIngest(spark, resolve_output_folder(spark, output)),
    )


def stream_pattern_time_share(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update each pattern's share of active time."""
    return replay(
        read_phases(spark, data_dir),
        PatternShares(spark, resolve_output_folder(spark, output)),
    )


def stream_top_jobs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the top ten jobs by access time."""
    return replay(
        read_phases(spark, data_dir),
        TopJobs(spark, resolve_output_folder(spark, output)),
    )


def stream_hourly_activity(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update hourly aggregates of active and idle phases."""
    return replay(
        read_phases(spark, data_dir),
        HourlyActivity(spark, resolve_output_folder(spark, output)),
    )


def stream_job_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update each job's sessions, merging those connected by a late-arriving phase."""
    return replay(
        read_phases(spark, data_dir),
        JobSessions(spark, resolve_output_folder(spark, output)),
    )


def stream_feed_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert records from the change feed, keeping the latest version of each phase."""
    phases = replay(
        read_phase_feed(spark, data_dir),
        FeedUpsert(spark, resolve_output_folder(spark, output)),
    )
    return stringify_arrays(
        phases.select("start_us", "end_us", "change_id", "duration", "patterns", "jobs")
    )


def stream_feed_delay(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track the change feed's arrival delay per day."""
    return replay(
        read_phase_feed(spark, data_dir),
        FeedDelay(spark, resolve_output_folder(spark, output)),
    )


def stream_pattern_watch(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit an alert for each phase that lasts at least one second and matches a saved search."""
    alert_job = PatternWatch(
        spark,
        resolve_output_folder(spark, output),
        read_pattern_searches(spark, data_dir),
    )
    return replay(read_phases(spark, data_dir), alert_job)
