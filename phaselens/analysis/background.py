"""Background file system load from other jobs during each job's run."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr, lit, size

from phaselens.analysis.jobs import explode_known_jobs
from phaselens.functions import phase
from phaselens.operators.joins import lookup_join
from phaselens.operators.running import (
    aggregate_columns,
    with_running_aggregates,
    with_running_aggregates_presorted,
)
from phaselens.operators.staging import materialize_with_metrics
from phaselens.schema import PHASE_KEY

_DELTA_AGGREGATIONS = dict.fromkeys(["jobs", "starts", "ends"], "sum")


def compute_background_load(phases: DataFrame, batch_jobs: DataFrame) -> DataFrame:
    """For each finished job, count the active phases overlapping its run and sum its own and other jobs' time in them.

    Job time is accumulated along a single timeline. The total within a run is the difference between the
    cumulative sums at its end and start, so each phase is joined only to the jobs that it lists.
    """
    runs = batch_jobs.filter("ended_at > started_at")
    runs = runs.selectExpr(
        "job_id", "unix_micros(started_at) AS began", "unix_micros(ended_at) AS ended"
    ).distinct()
    runs, n_runs = materialize_with_metrics(runs, "count(*)")
    active_phases = phases.filter(phase.is_active() & phase.has_positive_span())

    job_phases = lookup_join(
        explode_known_jobs(active_phases, *PHASE_KEY),
        runs,
        ["job_id"],
        table_rows=n_runs,
    )
    own_time = job_phases.selectExpr(
        "job_id",
        "greatest(least(end_us, ended) - greatest(start_us, began), 0) AS own_us",
    )
    boundary_terms = _get_sums_at_run_boundaries(active_phases, runs).selectExpr(
        "job_id",
        "side * instant AS run_us",
        "if(side > 0, starts_before, -ends_before) AS n_phases",
        "0L AS own_us",
        "side * (job_us_before + job_us) AS job_us",
    )
    sum_exprs = aggregate_columns(dict.fromkeys(boundary_terms.columns[1:], "sum"))
    totals = (
        boundary_terms.unionByName(own_time, allowMissingColumns=True)
        .groupBy("job_id")
        .agg(*sum_exprs)
    )
    background_load = totals.selectExpr(
        "*",
        "job_us - own_us AS other_job_us",
        "(job_us - own_us) / run_us AS mean_other_jobs",
    )
    return background_load.drop("job_us")


def _get_sums_at_run_boundaries(active_phases: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the running sums at the start (`side` -1) and end (`side` 1) of every run."""
    phase_events = active_phases.withColumn("n", size(phase.known_jobs())).selectExpr(
        "stack(2, start_us, n, 1, 0, end_us, -n, 0, 1) AS (instant, jobs, starts, ends)"
    )
    deltas = (
        phase_events.groupBy("instant")
        .agg(*aggregate_columns(_DELTA_AGGREGATIONS))
        .withColumn("side", lit(0))
    )
    run_boundaries = runs.selectExpr(
        "job_id", "stack(2, began, -1, ended, 1) AS (instant, side)"
    )
    # At equal timestamps, run ends sort first and run starts last, which excludes phases that are only adjacent to a run.
    order_by = ["instant", desc("side")]
    running_totals = with_running_aggregates(
        deltas.unionByName(run_boundaries, allowMissingColumns=True),
        {**_DELTA_AGGREGATIONS, "instant": "max"},
        order_by,
    )
    job_time = running_totals.withColumn(
        "job_us", expr("coalesce(jobs_before * (instant - instant_before), 0)")
    )
    return with_running_aggregates_presorted(job_time, {"job_us": "sum"}).filter(
        "side != 0"
    )
