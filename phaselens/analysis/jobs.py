"""File system access time by job, user and project.

Phase time is attributed in two ways. Totals are per entry: every entry in the job list gets the full
duration, so duplicate ids are counted each time and the unknown job -1 also has a total. Job behaviour
metrics count each phase once per distinct known job.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, count, desc, explode, expr, lit, size

from phaselens.functions import phase
from phaselens.functions.instants import DAY, HOUR, SECOND, period_index
from phaselens.functions.pattern_set import (
    explode_mask_bits,
    pattern_mask,
    sum_per_pattern,
)
from phaselens.operators.order_statistics import (
    MEDIAN_RANKS,
    median,
    order_statistics,
    quartile_summary,
)
from phaselens.operators.ranking import top_k, top_k_with_ties
from phaselens.operators.running import (
    with_running_aggregates,
    with_running_aggregates_by_band,
)
from phaselens.operators.staging import materialize


def explode_job_entries(phases: DataFrame, *columns: str) -> DataFrame:
    """Return `job_id`, `duration` and any additional columns for each job entry of an active phase with a duration."""
    active_phases = phases.filter(phase.is_active() & expr("duration IS NOT NULL"))
    return active_phases.selectExpr(
        "explode(jobs) AS job_id", "duration", *columns
    ).filter("job_id IS NOT NULL")


def explode_known_jobs(phases: DataFrame, *columns: Column | str) -> DataFrame:
    """Explode each phase into one row per known job, with the given columns and `job_id`."""
    # Selecting first computes the columns once per phase instead of once per job.
    return (
        phases.select("jobs", *columns)
        .withColumn("job_id", explode(phase.known_jobs()))
        .drop("jobs")
    )


def compute_job_totals(phases: DataFrame) -> DataFrame:
    """Sum each job's access time over its entries as `total_duration`."""
    return (
        explode_job_entries(phases)
        .groupBy("job_id")
        .agg(F.sum("duration").alias("total_duration"))
    )


def compute_positive_job_totals(phases: DataFrame) -> DataFrame:
    """Apply `compute_job_totals` to positive durations only, as required for accounting."""
    return compute_job_totals(phases.filter("duration > 0"))


def get_top_jobs(totals: DataFrame, k: int = 10) -> DataFrame:
    """Rank the top `k` jobs from `compute_job_totals`, breaking ties by ascending job id."""
    return top_k(totals, [desc("total_duration"), "job_id"], k).select(
        "rank", "job_id", "total_duration"
    )


def compute_access_totals(phases: DataFrame) -> DataFrame:
    """Compute each job's entry count, total duration, earliest start and latest end."""
    return (
        explode_job_entries(phases, "start_us", "end_us")
        .groupBy("job_id")
        .agg(
            count("*").alias("n_entries"),
            F.sum("duration").alias("total_duration"),
            F.min("start_us").alias("first_start_us"),
            F.max("end_us").alias("last_end_us"),
        )
    )


def duration_profiles(phases: DataFrame) -> DataFrame:
    """Compute exact duration statistics over each job's entries, without collecting a skewed job's values in one task."""
    return quartile_summary(
        explode_job_entries(phases), "duration", ["job_id"], many_keys=True
    )


def compute_shared_time(phases: DataFrame) -> DataFrame:
    """Compute each job's solo time, shared time and `fair_duration`, which splits every phase evenly among its jobs."""
    job_phases = explode_known_jobs(
        phases.filter(phase.is_active_with_duration()),
        "duration",
        size(phase.known_jobs()).alias("k"),
    )
    return job_phases.groupBy("job_id").agg(
        expr("sum(if(k = 1, duration, 0)) AS solo_duration"),
        expr("sum(if(k > 1, duration, 0)) AS shared_duration"),
        expr("sum(duration / k) AS fair_duration"),
        expr("max(k) AS peak_jobs"),
    )


def find_dominant_pattern(phases: DataFrame) -> DataFrame:
    """Find the known pattern with the most access time for each job, breaking ties by smallest pattern id."""
    pattern_times = _sum_time_per_pattern(
        phases.filter(phase.is_active_with_duration())
    ).filter("mask != 0")
    return pattern_times.select(
        "job_id",
        expr("bit_count(mask) AS n_patterns"),
        expr("int(array_position(times, array_max(times)) - 1) AS top_pattern"),
        expr("array_max(times) AS top_duration"),
        phase.percent("array_max(times)", "access_time").alias("pct_top"),
    )


def get_top_jobs_per_pattern(phases: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` jobs by access time in each known pattern's phases, including ties."""
    pattern_times = _sum_time_per_pattern(
        phases.filter(phase.is_active() & expr("duration IS NOT NULL"))
    )
    totals = explode_mask_bits(materialize(pattern_times)).selectExpr(
        "pattern", "job_id", "times[pattern] AS total_duration"
    )
    top_jobs = top_k_with_ties(totals, "total_duration", k, keys=["pattern"])
    return top_jobs.select("pattern", "job_id", "rank", "total_duration", "is_tie")


def compute_time_concentration(phases: DataFrame) -> DataFrame:
    """Rank all jobs by access time and compute the cumulative share of the total at each rank."""
    totals = compute_positive_job_totals(phases).withColumn("jobs", lit(1))
    ranked = with_running_aggregates(
        totals,
        {"jobs": "sum", "total_duration": "sum"},
        [desc("total_duration"), "job_id"],
    )
    running_duration_sql = "total_duration_before + total_duration"
    return ranked.select(
        "job_id",
        expr("jobs_before + 1 AS rank"),
        "total_duration",
        expr(running_duration_sql).alias("running_duration"),
        phase.percent(running_duration_sql, "total_duration_total").alias(
            "running_pct"
        ),
    )


def burst_rhythm(phases: DataFrame, pause_us: int = SECOND) -> DataFrame:
    """Summarize each job's I/O bursts and the median time between burst starts, which reveals checkpoint intervals.

    A burst ends when the job has no active phase for more than `pause_us`.
    """
    if pause_us <= 0:
        raise ValueError("the pause between bursts must be positive")
    intervals = explode_known_jobs(
        phases.filter(phase.is_active() & phase.has_positive_span()),
        "start_us",
        "end_us",
    )
    # Phases that start in the same `pause_us` bucket belong to one burst, so pre-aggregate by job and bucket.
    buckets = intervals.groupBy("job_id", period_index("start_us", pause_us)).agg(
        F.min("start_us").alias("start"), F.max("end_us").alias("end")
    )
    day = period_index("start", DAY)
    buckets = with_running_aggregates_by_band(
        materialize(buckets.select("job_id", "start", "end")),
        {"end": "max"},
        ["start"],
        day,
        ["job_id"],
    )
    burst_starts = buckets.filter(
        f"end_before IS NULL OR start - end_before > {pause_us:d}"
    )
    burst_starts = materialize(
        burst_starts.select("job_id", "start", "end_before", "end_total")
    )
    # Each burst's first row carries the start and end of both the previous burst and the job's last burst.
    bursts = with_running_aggregates_by_band(
        burst_starts, {"start": "max"}, ["start"], day, ["job_id"]
    ).selectExpr(
        "job_id",
        "start - start_before AS period",
        "1 AS n_bursts",
        "greatest(end_before - start_before, end_total - start_total) AS longest_burst_us",
    )
    aggregations = {"n_bursts": "sum", "longest_burst_us": "max"}
    burst_stats = order_statistics(
        materialize(bursts),
        "period",
        MEDIAN_RANKS,
        ["job_id"],
        aggregations,
        many_keys=True,
    )
    return burst_stats.select(
        "job_id", *aggregations, median().alias("median_period_us")
    )


def compute_io_fraction(phases: DataFrame, batch_jobs: DataFrame) -> DataFrame:
    """Compute each logged job's access time as a percentage of run time and in node hours, to find I/O-bound jobs."""
    run_time_sql = "nullif(greatest(unix_micros(ended_at) - unix_micros(started_at), 0), 0) AS run_us"
    logged_jobs = batch_jobs.selectExpr("job_id", "nodes", run_time_sql).distinct()
    return (
        logged_jobs.join(compute_positive_job_totals(phases), "job_id", "left")
        .fillna(0, "total_duration")
        .select(
            "job_id",
            "total_duration",
            "run_us",
            phase.percent("total_duration", "run_us").alias("pct_io"),
            expr(f"double(total_duration) * nodes / {HOUR} AS io_node_hours"),
        )
    )


def compute_usage_rollup(phases: DataFrame, batch_jobs: DataFrame) -> DataFrame:
    """Roll up job counts and access time by project and user, by project and overall. Unlogged jobs have null names."""
    owners = batch_jobs.select("job_id", "project", "user_name").distinct()
    rollup_totals = (
        compute_positive_job_totals(phases)
        .join(owners, "job_id", "left")
        .rollup("project", "user_name")
        .agg(
            expr(
                "CASE grouping_id() WHEN 0 THEN 'user' WHEN 1 THEN 'project' ELSE 'all' END AS level"
            ),
            count("*").alias("n_jobs"),
            F.sum("total_duration").alias("total_duration"),
        )
    )
    # A rollup over empty input has no grand total row, so add one with zeros.
    zero_total = phases.sparkSession.sql(
        "SELECT 'all' AS level, 0L AS n_jobs, 0L AS total_duration"
    )
    return (
        rollup_totals.unionByName(zero_total, allowMissingColumns=True)
        .groupBy("level", "project", "user_name")
        .agg(
            F.sum("n_jobs").alias("n_jobs"),
            F.sum("total_duration").alias("total_duration"),
        )
    )


def build_application_profiles(phases: DataFrame, batch_jobs: DataFrame) -> DataFrame:
    """For each declared application, compute the job count and share of access time per known pattern.

    Only phases with a single known job are used, since only there can a pattern be attributed to a job.
    """
    solo_phases = phases.filter(
        phase.is_active_with_duration() & (size(phase.known_jobs()) == 1)
    )
    job_apps = batch_jobs.filter("app IS NOT NULL").select("job_id", "app").distinct()
    usage = (
        _sum_time_per_pattern(solo_phases)
        .join(job_apps, "job_id")
        .selectExpr("*", "posexplode(times) AS (pattern, time)")
    )
    profiles = usage.groupBy("app", "pattern").agg(
        expr("count_if(time > 0) AS n_jobs"),
        expr("sum(time) AS total_duration"),
        phase.percent("sum(time)", "sum(access_time)").alias("pct_time"),
    )
    return profiles.filter("n_jobs > 0")


def _sum_time_per_pattern(phases: DataFrame) -> DataFrame:
    """Return one row per job with its pattern bitmask (`mask`), per-pattern `times` and total `access_time`."""
    return (
        explode_known_jobs(phases, "duration", pattern_mask())
        .groupBy("job_id")
        .agg(
            bit_or("mask").alias("mask"),
            sum_per_pattern("duration").alias("times"),
            F.sum("duration").alias("access_time"),
        )
    )
