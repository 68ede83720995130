"""Detection of recurring workload regimes, such as checkpoint storms, steady reads and low activity."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    desc,
    expr,
    greatest,
    sort_array,
    struct,
)

from phaselens.functions import phase
from phaselens.functions.instants import DAY, MINUTE, SECOND, period_index, period_start
from phaselens.functions.pattern_set import pattern_mask
from phaselens.learning import hidden_markov
from phaselens.operators.joins import lookup_join
from phaselens.operators.running import aggregate_columns
from phaselens.operators.staging import partitions_for, materialize
from phaselens.schema import KNOWN_PATTERNS

# Metrics summed per window, then per segment. Phases are counted where they start, and their time is split by overlap.
_PATTERN_TIME_COLUMNS = [f"pattern_{pattern}_us" for pattern in KNOWN_PATTERNS]
_SUM_AGGREGATIONS = dict.fromkeys(
    [
        "n_phases",
        "n_active",
        "recorded_us",
        "active_us",
        "job_us",
        *_PATTERN_TIME_COLUMNS,
    ],
    "sum",
)
_SPAN_AGGREGATIONS = {"start_us": "min", "end_us": "max", **_SUM_AGGREGATIONS}

# Load and pattern mix features per window, scaled so that a difference of one is meaningful.
_FEATURES = (
    "4 * active_us / greatest(recorded_us, 1)",
    "ln(1 + n_active) / 3",
    "ln(1 + job_us / greatest(recorded_us, 1))",
    *(
        f"2 * {time_col} / greatest(recorded_us, 1)"
        for time_col in _PATTERN_TIME_COLUMNS
    ),
)
_MAX_SEED_CANDIDATES = 1024
_MIN_SEED_SEPARATION = 1.5
_STORM_RATE_FACTOR = 1.5


def detect_regimes(
    phases: DataFrame,
    max_regimes: int = 8,
    window_us: int = 10 * SECOND,
    max_gap_us: int = 10 * MINUTE,
) -> DataFrame:
    """Split the recorded timeline into segments that each belong to a single regime.

    Each phase's time is allocated to the windows it overlaps. A hidden Markov model learns up to
    `max_regimes` states from the load and pattern mix of those windows, so regimes with equal load
    are distinguished by their patterns. A segment ends only at a regime change or a recording gap
    longer than `max_gap_us`. Each row has the regime's `label`, the number of phases starting in the
    segment, its recorded and active time, its mean job count while active, the pattern with the most
    time, and the regime's mean posterior probability as `confidence`.
    """
    observations = materialize(
        _build_observations(_aggregate_windows(phases, window_us), max_gap_us)
    )
    sequence_agg = sort_array(
        collect_list(struct(*_SPAN_AGGREGATIONS, "features"))
    ).alias("steps")
    sequences = materialize(
        observations.repartition(partitions_for(observations), "day")
        .groupBy("day", "run")
        .agg(sequence_agg)
    )
    model = hidden_markov.train(
        sequences,
        "steps.features",
        hidden_markov.init_model(_select_initial_means(observations, max_regimes)),
    )
    decoded = sequences.withColumn(
        "beliefs", hidden_markov.predict_state_probabilities(model, "steps.features")
    )
    daily_segments = materialize(_build_daily_segments(decoded))
    segments = _merge_segments_across_days(daily_segments, max_gap_us)

    pattern_times_sql = f"array({', '.join(_PATTERN_TIME_COLUMNS)})"
    return lookup_join(
        segments,
        _label_regimes(daily_segments, window_us),
        ["regime"],
        table_rows=max_regimes,
    ).select(
        *"start_us end_us regime label n_phases recorded_us active_us".split(),
        phase.percent("active_us", "recorded_us").alias("pct_active"),
        expr("try_divide(job_us, active_us) AS mean_jobs"),
        expr(
            f"if(array_max({pattern_times_sql}) > 0, {_build_argmax_sql(pattern_times_sql)}, null) AS top_pattern"
        ),
        expr("least(believed_us / judged_us, 1) AS confidence"),
    )


def _aggregate_windows(phases: DataFrame, window_us: int) -> DataFrame:
    """Aggregate metrics for each window that overlaps a phase. `has_edge` marks those where a phase starts or ends."""
    phase_bounds = phases.withColumn("end_us", greatest("start_us", "end_us")).select(
        "start_us",
        "end_us",
        period_start("start_us", window_us).alias("head"),
        period_start("greatest(end_us - 1, start_us)", window_us).alias("tail"),
        phase.is_active().cast("int").alias("active"),
        expr("double(greatest(njobs, 0)) AS njobs"),
        pattern_mask(),
    )
    # Split each phase into a first window, a span of full windows and a last window. Aggregate spans before exploding.
    spans_sql = f"""stack(3,
        head, head, least(end_us, head + {window_us:d}) - start_us, 1, true,
        head + {window_us:d}, tail - {window_us:d}, {window_us:d}L, 0, false,
        greatest(tail, head + {window_us:d}), tail, end_us - tail, 0, true) AS (first, last, time, starts, has_edge)"""
    spans = (
        phase_bounds.selectExpr("active", "njobs", "mask", spans_sql)
        .filter("first <= last")
        .selectExpr(
            *(
                "first",
                "last",
                "has_edge",
                "starts AS n_phases",
                "starts * active AS n_active",
            ),
            *(
                "time AS recorded_us",
                "time * active AS active_us",
                "time * active * njobs AS job_us",
            ),
            *(
                f"time * active * getbit(mask, {pattern}) AS {name}"
                for pattern, name in enumerate(_PATTERN_TIME_COLUMNS)
            ),
        )
    )
    aggregates = aggregate_columns({**_SUM_AGGREGATIONS, "has_edge": "max"})
    spans = spans.groupBy("first", "last").agg(*aggregates)
    windows = spans.withColumn(
        "start_us", expr(f"explode(sequence(first, last, {window_us:d}L))")
    )
    return (
        windows.groupBy("start_us")
        .agg(*aggregates)
        .withColumn("end_us", col("start_us") + window_us)
    )


def _build_observations(windows: DataFrame, max_gap_us: int) -> DataFrame:
    """Sessionise each day's windows into runs, merge consecutive windows with no phase boundary, and add `features`."""
    over_day = "OVER (PARTITION BY day ORDER BY start_us)"
    group_starts = {
        "run": f"if(start_us - lag(end_us) {over_day} <= {max_gap_us:d}, null, start_us)",
        "step": f"if(NOT has_edge AND NOT lag(has_edge) {over_day}, null, start_us)",
    }
    return (
        windows.withColumn("day", period_index("start_us", DAY))
        .withColumns(
            {name: expr(start_sql) for name, start_sql in group_starts.items()}
        )
        .withColumns({name: expr(f"max({name}) {over_day}") for name in group_starts})
        .groupBy("day", "run", "step")
        .agg(*aggregate_columns(_SPAN_AGGREGATIONS))
        .withColumn("features", expr(f"array({', '.join(_FEATURES)})"))
    )


def _select_initial_means(observations: DataFrame, max_regimes: int) -> np.ndarray:
    """Select initial state means from the centroids of frequent, well-separated feature bins."""
    means = [F.round(avg(col("features")[index]), 6) for index in range(len(_FEATURES))]
    bins = observations.groupBy(
        expr("transform(features, value -> int(round(value))) AS kind")
    )
    bins = bins.agg(count("*").alias("n"), array(*means).alias("centre"))
    top_bins = bins.orderBy(desc("n"), "kind").limit(_MAX_SEED_CANDIDATES).collect()
    if not top_bins:
        return np.zeros((1, len(_FEATURES)))
    counts = np.array([row.n for row in top_bins])
    centroids = np.array([row.centre for row in top_bins])
    seeds = centroids[:1]
    while len(seeds) < max_regimes:
        distances = np.linalg.norm(centroids[:, None] - seeds, axis=2).min(axis=1)
        scores = counts * distances**2 * (distances >= _MIN_SEED_SEPARATION)
        if not scores.any():
            break
        seeds = np.vstack([seeds, centroids[scores.argmax()]])
    return seeds[np.argsort(seeds[:, 0], kind="stable")]


def _build_daily_segments(decoded: DataFrame) -> DataFrame:
    """Group consecutive steps in the same regime into segments. `at_border` marks each day's first and last segment."""
    over_run = "OVER (PARTITION BY day, run ORDER BY start_us)"
    over_day = "OVER (PARTITION BY day)"
    return (
        decoded.selectExpr("day", "run", "inline(arrays_zip(steps, beliefs))")
        .selectExpr(
            "day",
            "run",
            "steps.*",
            "array_max(beliefs) AS belief",
            f"{_build_argmax_sql('beliefs')} AS regime",
        )
        .selectExpr(
            "*",
            "end_us - start_us AS judged_us",
            "(end_us - start_us) * belief AS believed_us",
        )
        .withColumn(
            "opens", expr(f"if(regime = lag(regime) {over_run}, null, start_us)")
        )
        .withColumn("opens", expr(f"max(opens) {over_run}"))
        .groupBy("day", "opens", "regime")
        .agg(*_segment_aggregates())
        .withColumn(
            "at_border",
            expr(f"opens IN (min(opens) {over_day}, max(opens) {over_day})"),
        )
    )


def _merge_segments_across_days(segments: DataFrame, max_gap_us: int) -> DataFrame:
    """Merge segments that continue across days. Only each day's first and last segment need the global sort."""
    over_all = "OVER (ORDER BY start_us)"
    is_continuation = (
        f"day != lag(day) {over_all} AND regime = lag(regime) {over_all}"
        f" AND start_us - lag(end_us) {over_all} <= {max_gap_us:d}"
    )
    merged = (
        segments.filter("at_border")
        .withColumn("opens", expr(f"if({is_continuation}, null, start_us)"))
        .withColumn("opens", expr(f"max(opens) {over_all}"))
        .groupBy("opens", "regime")
        .agg(*_segment_aggregates())
    )
    return merged.union(segments.filter("NOT at_border").select(merged.columns))


def _label_regimes(segments: DataFrame, window_us: int) -> DataFrame:
    """Label a regime 'storm' if its active phase rate is well above the median, otherwise 'steady' or 'lull' by load."""
    regimes = segments.groupBy("regime").agg(
        expr(f"sum(n_active) / sum(judged_us) * {window_us:d} AS pace"),
        expr("sum(active_us) > sum(recorded_us) / 2 AS is_busy"),
    )
    is_storm = f"pace > greatest({_STORM_RATE_FACTOR} * median(pace) OVER (), 1)"
    return regimes.selectExpr(
        "regime", f"if({is_storm}, 'storm', if(is_busy, 'steady', 'lull')) AS label"
    )


def _segment_aggregates() -> list[Column]:
    return aggregate_columns(
        {**_SPAN_AGGREGATIONS, "judged_us": "sum", "believed_us": "sum"}
    )


def _build_argmax_sql(array_sql: str) -> str:
    return f"int(array_position({array_sql}, array_max({array_sql})) - 1)"
