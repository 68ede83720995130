"""Timeline analysis: gaps and overlaps, busy periods and jobs running during idle phases."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, expr, posexplode_outer

from phaselens.functions import phase
from phaselens.operators.ranking import top_k
from phaselens.operators.running import (
    with_running_aggregates,
    with_running_aggregates_presorted,
)
from phaselens.operators.staging import materialize
from phaselens.schema import PHASE_KEY


def find_gaps_and_overlaps(phases: DataFrame) -> DataFrame:
    """Find intervals that don't start at the latest preceding end time, with the length of the gap or overlap."""
    intervals = phases.filter(phase.has_positive_span()).select(*PHASE_KEY)
    aggregations = {"start_us": "last", "end_us": "last", "reach": "max"}
    with_previous = with_running_aggregates(
        intervals, aggregations, PHASE_KEY, derived=[col("end_us").alias("reach")]
    )
    # Duplicates are adjacent in this sort order, so deduplication needs no extra shuffle.
    deduplicated = with_previous.filter(
        "start_us != start_us_before OR end_us != end_us_before"
    )
    with_coverage = deduplicated.withColumnRenamed("reach_before", "covered_until")
    return with_coverage.filter("start_us != covered_until").selectExpr(
        *PHASE_KEY,
        "covered_until",
        "if(start_us > covered_until, 'gap', 'overlap') AS kind",
        "abs(least(end_us, covered_until) - start_us) AS length_us",
    )


def busy_periods(phases: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping active phases into periods, and count each period's phases and distinct jobs."""
    active_phases = phases.filter(phase.is_active() & phase.has_positive_span()).select(
        *PHASE_KEY, "njobs", "jobs"
    )
    with_coverage = with_running_aggregates(
        active_phases, {"end_us": "max"}, ["start_us"]
    )
    with_period_starts = with_coverage.withColumn(
        "opens", expr("if(start_us <= end_us_before, null, start_us)")
    )
    # Forward-fill the latest period start to assign each phase to its period.
    phase_jobs = with_running_aggregates_presorted(
        with_period_starts, {"opens": "max"}
    ).select(
        coalesce("opens", "opens_before").alias("start_us"),
        "end_us",
        "njobs",
        posexplode_outer(phase.known_jobs()).alias("entry", "job_id"),
    )
    per_job = phase_jobs.groupBy("start_us", "job_id").agg(
        F.max("end_us").alias("end_us"),
        expr("count_if(coalesce(entry, 0) = 0) AS n"),
        F.max("njobs").alias("njobs"),
    )
    return per_job.groupBy("start_us").agg(
        F.max("end_us").alias("end_us"),
        F.sum("n").alias("n_phases"),
        count("job_id").alias("n_jobs"),
        F.max("njobs").alias("peak_njobs"),
    )


def compute_state_intervals(phases: DataFrame) -> DataFrame:
    """Split the timeline into maximal 'active', 'idle' or 'unrecorded' intervals.

    Unlike summing durations, this does not double-count overlapping phases. Where active and idle
    phases overlap, the file system counts as active.
    """
    intervals = phases.filter(phase.has_positive_span()).select(
        *PHASE_KEY, phase.is_idle().alias("is_idle")
    )
    boundaries = intervals.selectExpr(
        "stack(2, start_us, 1, end_us, -1) AS (instant, step)", "is_idle"
    )
    deltas = boundaries.groupBy("instant").agg(
        expr("sum(if(is_idle, 0, step)) AS active"),
        expr("sum(if(is_idle, step, 0)) AS idle"),
    )
    open_phase_counts = with_running_aggregates(
        deltas.filter("active != 0 OR idle != 0"),
        {"active": "sum", "idle": "sum"},
        ["instant"],
    )

    def build_state_sql(active_count_sql: str, idle_count_sql: str) -> str:
        return f"CASE WHEN {active_count_sql} > 0 THEN 'active' WHEN {idle_count_sql} > 0 THEN 'idle' ELSE 'unrecorded' END"

    state_before = build_state_sql("active_before", "idle_before")
    state_after = build_state_sql("active_before + active", "idle_before + idle")
    interval_ends = open_phase_counts.filter(
        f"{state_before} != {state_after}"
    ).selectExpr("instant AS end_us", f"{state_before} AS state")
    state_intervals = with_running_aggregates(
        materialize(interval_ends), {"end_us": "max"}, ["end_us"]
    ).filter("end_us_before IS NOT NULL")
    return state_intervals.selectExpr("end_us_before AS start_us", "end_us", "state")


def get_longest_state_intervals(phases: DataFrame, k: int = 20) -> DataFrame:
    """Return the `k` longest intervals per state: sustained load, potential maintenance windows and recording outages."""
    state_intervals = compute_state_intervals(phases).withColumn(
        "length_us", expr("end_us - start_us")
    )
    ranked = top_k(state_intervals, [desc("length_us"), "start_us"], k, ["state"])
    return ranked.select("state", "rank", *PHASE_KEY, "length_us")


def count_running_jobs_when_idle(phases: DataFrame, batch_jobs: DataFrame) -> DataFrame:
    """Count running jobs and nodes at the start of each idle phase, to distinguish idle storage from an idle cluster.

    Uses a sweep line over job starts, job ends and idle phases to avoid a range join of phases and jobs.
    """
    job_runs = batch_jobs.select("job_id", "nodes", "started_at", "ended_at").distinct()
    job_events = job_runs.filter(
        "started_at IS NOT NULL AND (ended_at IS NULL OR ended_at > started_at)"
    ).selectExpr(
        "stack(2, unix_micros(started_at), 1L, unix_micros(ended_at), -1L) AS (start_us, jobs)",
        "nodes",
    )
    job_events = job_events.filter("start_us IS NOT NULL").withColumn(
        "nodes", expr("jobs * nodes")
    )
    idle_phases = phases.filter(phase.is_idle()).select(*PHASE_KEY).distinct()
    # Job events have a null end_us, so they sort before idle phases that start at the same timestamp.
    running_totals = with_running_aggregates(
        idle_phases.unionByName(job_events, allowMissingColumns=True),
        {"jobs": "sum", "nodes": "sum"},
        PHASE_KEY,
    )
    return running_totals.filter("end_us IS NOT NULL").selectExpr(
        *PHASE_KEY, "jobs_before AS running_jobs", "nodes_before AS running_nodes"
    )
