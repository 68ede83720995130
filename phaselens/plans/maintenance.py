"""Queries that load, audit, repair, publish and archive the trace."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from phaselens.functions.instants import to_micros
from phaselens.maintenance import audits
from phaselens.maintenance.archive import TraceArchive
from phaselens.maintenance.feed import JobTotals, MergedTrace
from phaselens.maintenance.loading import TraceStore, write_combined_trace
from phaselens.maintenance.publishing import FullTrace
from phaselens.maintenance.repair import quarantined_phases, repair_phases
from phaselens.maintenance.slicing import write_slices
from phaselens.plans.presentation import (
    stringify_arrays,
    resolve_output_folder,
    write_and_read_back,
)
from phaselens.sources.tables import (
    read_batch_jobs,
    read_phase_feed,
    read_phase_lines,
    read_phases,
)

ARCHIVE_CUTOFF = datetime(2025, 5, 1, tzinfo=UTC)


def load_trace(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load trace text into a typed table, quarantine rejected lines, and return the typed table."""
    store = TraceStore(spark, resolve_output_folder(spark, output))
    store.load(read_phase_lines(spark, data_dir))
    return stringify_arrays(store.phases.read())


def trace_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each trace file's lines by kind and locate its first malformed line."""
    return audits.audit_files(read_phase_lines(spark, data_dir))


def combine_trace_slices(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write overlapping trace files as one deduplicated trace and flag conflicting duplicates."""
    return write_combined_trace(
        read_phase_lines(spark, data_dir), resolve_output_folder(spark, output)
    )


def phase_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored phases that violate each consistency rule."""
    return audits.audit_phases(read_phases(spark, data_dir))


def repair_trace(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return a repaired copy of the trace that passes the consistency audit.

    In the output folder, `phases` holds the repaired copy and `quarantine` holds every row that lost data in the repair.
    """
    phases = read_phases(spark, data_dir)
    folder = resolve_output_folder(spark, output)
    repaired = write_and_read_back(repair_phases(phases), f"{folder}/phases")
    write_and_read_back(quarantined_phases(phases, repaired), f"{folder}/quarantine")
    return stringify_arrays(repaired)


def job_log_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unlogged jobs, jobs without I/O and I/O outside a job's run interval."""
    return audits.reconcile_with_log(
        read_phases(spark, data_dir), read_batch_jobs(spark, data_dir)
    )


def merge_phase_feed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge late-arriving phases, updates and deletes into the trace, then store and return the result."""
    trace = MergedTrace(spark, resolve_output_folder(spark, output))
    trace.merge(read_phases(spark, data_dir), read_phase_feed(spark, data_dir))
    return stringify_arrays(trace.read())


def refresh_job_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refresh the stored access time per job from the change feed and return the jobs that changed."""
    totals = JobTotals(spark, resolve_output_folder(spark, output))
    return totals.refresh(
        read_phases(spark, data_dir), read_phase_feed(spark, data_dir)
    )


def build_full_trace(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish one trace from the stored table, raw text and change feed, and reconcile record counts by day."""
    inputs = (
        reader(spark, data_dir)
        for reader in (read_phases, read_phase_lines, read_phase_feed)
    )
    return FullTrace(spark, resolve_output_folder(spark, output)).publish(*inputs)


def split_trace_by_size(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    slice_bytes: int = 1_000_000,
) -> DataFrame:
    """Split the trace text into time-ordered slices (1 MB by default) that can be used as report input."""
    return write_slices(
        read_phase_lines(spark, data_dir),
        resolve_output_folder(spark, output),
        slice_bytes,
    )


def archive_old_phases(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: datetime = ARCHIVE_CUTOFF,
) -> DataFrame:
    """Archive phases that ended by `cutoff` and return time totals from the archive summaries and remaining phases."""
    archive = TraceArchive(spark, resolve_output_folder(spark, output))
    archive.retire(to_micros(cutoff), read_phases(spark, data_dir))
    return archive.totals()
