"""File system load by day, by hour of the week and in peak windows.

Each analysis first aggregates the trace to a table whose size depends only on the time range covered.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    expr,
    posexplode_outer,
    size,
    when,
)

from phaselens.analysis.timeline import compute_state_intervals
from phaselens.functions import phase
from phaselens.functions.instants import (
    DAY,
    MINUTE,
    period_index,
    utc_day,
    utc_hour,
    utc_weekday,
)
from phaselens.operators.order_statistics import magnitude_band
from phaselens.operators.ranking import top_k
from phaselens.operators.running import (
    aggregate_columns,
    with_running_aggregates_by_band,
)
from phaselens.operators.staging import materialize


def daily_utilization(phases: DataFrame) -> DataFrame:
    """Compute active and idle time per day, splitting phases at midnight. Overlapping phases each count in full."""
    daily_totals = (
        _split_at_midnight(
            phases.filter(phase.has_positive_span()).withColumn("state", phase.state())
        )
        .groupBy("day")
        .agg(F.sum("n").alias("n_phases"), *map(_sum_time_in_state, phase.STATES))
    )
    return daily_totals.withColumn(
        "pct_active", phase.percent("active_us", "active_us + idle_us")
    )


def compute_daily_coverage(phases: DataFrame) -> DataFrame:
    """Compute active, idle and unrecorded wall-clock time, summing to 24 hours, for each day in the trace's range."""
    daily_totals = (
        _split_at_midnight(compute_state_intervals(phases))
        .groupBy("day")
        .agg(*map(_sum_time_in_state, phase.STATES))
    )
    return daily_totals.select(
        "*",
        expr(f"{DAY} - active_us - idle_us AS unrecorded_us"),
        phase.percent("active_us + idle_us", str(DAY)).alias("pct_recorded"),
    )


def weekday_hour_load(phases: DataFrame) -> DataFrame:
    """Compute phase counts, durations and distinct active jobs for all 168 hours of the week, by phase start time."""
    hourly_phases = phases.select(
        utc_weekday("start_us").alias("weekday"),
        utc_hour("start_us").alias("hour"),
        phase.is_idle().alias("idle"),
        "duration",
        "jobs",
    )
    entries = hourly_phases.select(
        "*",
        posexplode_outer(when(~col("idle"), phase.known_jobs())).alias(
            "entry", "job_id"
        ),
    )
    # Count phase-level measures only on the first exploded entry, so one scan yields both them and the job count.
    per_job = (
        entries.withColumn("first", expr("coalesce(entry, 0) = 0"))
        .groupBy("weekday", "hour", "job_id")
        .agg(
            expr("count_if(first) AS n_phases"),
            expr("sum(if(first AND NOT idle, duration, 0)) AS active_duration"),
            expr("sum(if(first AND idle, duration, 0)) AS idle_duration"),
        )
    )
    week_hours = phases.sparkSession.range(7 * 24).selectExpr(
        "int(id div 24 + 1) AS weekday", "int(id % 24) AS hour"
    )
    aggregations = dict.fromkeys(
        ("n_phases", "active_duration", "idle_duration"), "sum"
    )
    return (
        per_job.unionByName(week_hours, allowMissingColumns=True)
        .groupBy("weekday", "hour")
        .agg(*aggregate_columns(aggregations), count("job_id").alias("n_jobs"))
        .fillna(0, list(aggregations))
    )


def compute_concurrency_distribution(phases: DataFrame) -> DataFrame:
    """Compute the share of active time at, and at or above, each recorded concurrency level (`njobs`)."""
    concurrency_totals = (
        phases.filter(phase.is_active_with_duration() & expr("njobs IS NOT NULL"))
        .groupBy("njobs")
        .agg(count("*").alias("n_phases"), F.sum("duration").alias("time"))
    )
    return with_running_aggregates_by_band(
        materialize(concurrency_totals),
        {"time": "sum"},
        ["njobs"],
        magnitude_band("njobs"),
    ).select(
        "njobs",
        "n_phases",
        col("time").alias("total_duration"),
        phase.percent("time", "time_total").alias("pct_time"),
        phase.percent("time_total - time_before", "time_total").alias("pct_at_least"),
    )


def find_peak_windows(phases: DataFrame, minutes: int = 5, k: int = 20) -> DataFrame:
    """Find the `k` minute-aligned sliding windows with the highest total job access time.

    Each phase is reduced to load deltas at its start and end, so the processing cost is independent
    of its duration.
    """
    active_phases = phases.filter(
        phase.is_active() & phase.has_positive_span() & expr("njobs > 0")
    )
    events = active_phases.selectExpr(
        "stack(2, start_us, bigint(njobs), end_us, -bigint(njobs)) AS (t, step)"
    )
    # Starts and ends nearly cancel out, but partial sums in arbitrary order can overflow a bigint.
    per_minute = events.groupBy(period_index("t", MINUTE).alias("minute")).agg(
        expr(f"sum(step) * {MINUTE} AS change"),
        expr(
            f"bigint(sum(cast(step * pmod(t, {MINUTE}) AS decimal(18, 0)))) AS delayed"
        ),
    )
    # An event's load delta is split between its own minute and the next, and each part affects
    # `minutes` windows. Load is constant between events, so only the first k windows after an
    # event can rank in the top k.
    window_contributions = per_minute.selectExpr(
        "*", f"explode(sequence({1 - minutes:d}, {k:d})) AS offset"
    ).selectExpr(
        f"(minute + offset) * {MINUTE} AS window_start_us",
        f"if(offset <= 0, change - delayed, 0) + if(offset > {1 - minutes:d} AND offset <= 1, delayed, 0) AS change",
    )
    deltas = materialize(
        window_contributions.groupBy("window_start_us").agg(
            F.sum("change").alias("change")
        )
    )
    windows = with_running_aggregates_by_band(
        deltas,
        {"change": "sum"},
        ["window_start_us"],
        period_index("window_start_us", DAY),
    )
    windows = windows.selectExpr(
        "window_start_us", "change_before + change AS job_time_us"
    ).filter("job_time_us > 0")
    return top_k(windows, [desc("job_time_us"), "window_start_us"], k).selectExpr(
        "rank",
        "window_start_us",
        "job_time_us",
        f"job_time_us / {minutes * MINUTE} AS mean_jobs",
    )


def detect_daily_anomalies(
    phases: DataFrame, history_days: int = 14, min_days: int = 5, tolerance: float = 5
) -> DataFrame:
    """Flag days whose active phase count is an outlier relative to the preceding recorded days.

    `baseline` is the median of those days and `spread` their median absolute deviation, so one spike does not
    mask the next. A day is an anomaly if it deviates from the baseline by more than `tolerance` times `spread`.
    """
    daily_counts = (
        phases.filter(phase.is_active())
        .groupBy(utc_day("start_us").alias("day"))
        .agg(count("*").alias("n_phases"))
    )
    history = collect_list("n_phases").over(
        Window.orderBy("day").rowsBetween(-history_days, -1)
    )
    return (
        daily_counts.withColumn("history", when(size(history) >= min_days, history))
        .withColumn("baseline", expr(_build_median_sql("history")))
        .withColumn(
            "spread",
            expr(_build_median_sql("transform(history, n -> abs(n - baseline))")),
        )
        .withColumn(
            "is_anomaly",
            expr(f"(abs(n_phases - baseline) > {tolerance:f} * spread) <=> true"),
        )
        .drop("history")
    )


def _split_at_midnight(intervals: DataFrame) -> DataFrame:
    """Split groups of `n` intervals with the same `state` into one row per overlapped `day`, with their `time` in it."""
    with_day_bounds = intervals.select(
        "state",
        period_index("start_us", DAY).alias("first_day"),
        period_index("end_us - 1", DAY).alias("last_day"),
        expr(f"pmod(start_us, {DAY}) AS head"),
        expr(f"pmod(end_us - 1, {DAY}) + 1 AS tail"),
    )
    # Aggregate by day range before exploding, so long intervals are not expanded individually.
    spans = with_day_bounds.groupBy("state", "first_day", "last_day").agg(
        expr("count(*) AS n"),
        expr(f"sum(if(first_day = last_day, tail, {DAY}) - head) AS on_first_day"),
        expr("sum(if(first_day = last_day, 0, tail)) AS on_last_day"),
    )
    return spans.selectExpr(
        "*", "explode(sequence(first_day, last_day)) AS day"
    ).selectExpr(
        "date_from_unix_date(day) AS day",
        "state",
        "n",
        f"CASE day WHEN first_day THEN on_first_day WHEN last_day THEN on_last_day ELSE n * {DAY} END AS time",
    )


def _sum_time_in_state(state: str) -> Column:
    return expr(f"sum(if(state = '{state}', time, 0)) AS {state}_us")


def _build_median_sql(array_sql: str) -> str:
    middle_values = (
        f"get(sort_array({array_sql}), int((size({array_sql}) - {offset}) div 2))"
        for offset in (1, 0)
    )
    return f"({' + '.join(middle_values)}) / 2"
