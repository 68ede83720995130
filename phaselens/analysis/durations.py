"""Phase duration statistics: exact percentiles, histograms, extremes and comparisons."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, desc, explode, expr, lit

from phaselens.functions import phase
from phaselens.functions.pattern_set import is_known
from phaselens.operators.distribution import histogram
from phaselens.operators.joins import lookup_join
from phaselens.operators.order_statistics import (
    MEDIAN_RANKS,
    magnitude_band,
    median,
    order_statistics,
    quartile_summary,
)
from phaselens.operators.ranking import top_k
from phaselens.operators.running import with_row_index, with_running_aggregates

TAIL_PERMILLES = (1, 10, 50, 100, 250, 500, 750, 900, 950, 990, 999, 1000)

# Powers of ten from a microsecond to ten seconds, then a minute, ten minutes and an hour.
DURATION_BUCKET_EDGES = (1, 10, 100, 1e3, 1e4, 1e5, 1e6, 1e7, 6e7, 6e8, 36e8)


def select_state_durations(phases: DataFrame, *columns: str) -> DataFrame:
    """Select `state`, `duration` and any additional columns from phases with a non-null duration."""
    return phases.filter("duration IS NOT NULL").select(
        phase.state(), "duration", *columns
    )


def select_padded_state_durations(phases: DataFrame) -> DataFrame:
    """Return `select_state_durations` plus a null-duration row per state, so both states appear after grouping."""
    states = phases.sparkSession.range(1).select(
        explode(lit(list(phase.STATES))).alias("state")
    )
    return select_state_durations(phases).unionByName(states, allowMissingColumns=True)


def select_single_pattern_durations(phases: DataFrame) -> DataFrame:
    """Select `pattern` and `duration` from single-pattern phases, including idle and unknown patterns."""
    return phases.filter(phase.is_single_pattern()).selectExpr(
        "array_max(patterns) AS pattern", "duration"
    )


def compute_percentiles(
    phases: DataFrame, permilles: Sequence[int] = TAIL_PERMILLES
) -> DataFrame:
    """Compute duration percentiles per state by nearest rank, ceil(n * permille / 1000), without interpolation."""
    if not permilles or not all(1 <= permille <= 1000 for permille in permilles):
        raise ValueError("give permilles from 1 to 1000")
    positions = {
        permille: f"(n * {permille:d} + 999) div 1000" for permille in permilles
    }
    ranks = {f"at_{permille}": position for permille, position in positions.items()}
    structs_sql = ", ".join(
        f"({permille} AS permille, n, {position} AS position, at_{permille} AS duration)"
        for permille, position in positions.items()
    )
    percentiles = order_statistics(
        select_state_durations(phases), "duration", ranks, ["state"]
    )
    return percentiles.selectExpr("state", f"inline(array({structs_sql}))")


def compute_histogram_by_state(
    phases: DataFrame, edges: Sequence[float] = DURATION_BUCKET_EDGES
) -> DataFrame:
    """Compute the phase count and total duration per bucket for both states, even if one has no phases."""
    durations = select_padded_state_durations(phases)
    return histogram(durations, "duration", edges, ["state"]).withColumnRenamed(
        "bucket_sum", "bucket_duration"
    )


def compare_alone_and_concurrent(phases: DataFrame) -> DataFrame:
    """Compute exact duration statistics of each known pattern's active phases, alone versus concurrent with others."""
    active_phases = phases.filter(phase.is_active() & expr("duration IS NOT NULL"))
    durations = active_phases.select("patterns", "duration", phase.mode())
    durations = durations.withColumn(
        "pattern", explode(array_distinct("patterns"))
    ).filter(is_known())
    return quartile_summary(durations, "duration", ["pattern", "mode"])


def get_longest_phases(phases: DataFrame, k: int = 100) -> DataFrame:
    """Return the `k` longest distinct phases per state, breaking ties by earliest start."""
    durations = select_state_durations(phases, "start_us", "end_us")
    # The top k magnitude bands contain at least k distinct phases, so only those bands need deduplication.
    bands = durations.groupBy("state", magnitude_band("duration")).agg(
        F.max("duration").alias("peak")
    )
    thresholds = (
        top_k(bands, [desc("peak")], k, ["state"])
        .groupBy("state")
        .agg(expr(f"if(count(*) = {k:d}, min(peak), null) AS floor"))
    )
    candidates = lookup_join(
        durations, thresholds, ["state"], table_rows=len(phase.STATES)
    )
    candidates = (
        candidates.filter("floor IS NULL OR duration >= floor").drop("floor").distinct()
    )
    ranked = top_k(candidates, [desc("duration"), "start_us", "end_us"], k, ["state"])
    return ranked.select("state", "rank", "start_us", "end_us", "duration")


def summarize_time_slices(phases: DataFrame, n_slices: int = 10) -> DataFrame:
    """Summarize chronological slices of equal row count, to check whether the trace's head or tail is representative."""
    durations = (
        select_state_durations(phases, "start_us", "end_us")
        .withColumn("idle", expr("state = 'idle'"))
        .drop("state")
    )
    sliced = with_row_index(
        durations, ["start_us", "end_us", "duration", "idle"]
    ).selectExpr(
        f"int(position * {n_slices:d} div n_rows) AS slice",
        "duration",
        "int(idle) AS n_idle",
        "start_us AS first_start_us",
        "if(idle, 0, duration) AS active_duration",
        "if(idle, duration, 0) AS idle_duration",
    )
    aggregations = {
        "n_idle": "sum",
        "first_start_us": "min",
        "active_duration": "sum",
        "idle_duration": "sum",
    }
    slice_stats = order_statistics(
        sliced, "duration", MEDIAN_RANKS, ["slice"], aggregations
    )
    return slice_stats.select(
        "slice",
        col("n").alias("n_phases"),
        *aggregations,
        median().alias("median_duration"),
    )


def compute_drift(old: DataFrame, new: DataFrame) -> DataFrame:
    """Compute per-state duration drift between two traces: both medians and the exact Kolmogorov-Smirnov distance."""
    traces = {"old": old, "new": new}
    tagged = (
        select_state_durations(phases).withColumn("side", lit(side))
        for side, phases in traces.items()
    )
    sample_filters = {
        f"{side}_{state}": f"side = '{side}' AND state = '{state}'"
        for side in traces
        for state in phase.STATES
    }
    count_exprs = (
        expr(f"count_if({condition}) AS {sample}")
        for sample, condition in sample_filters.items()
    )
    counts = DataFrame.unionByName(*tagged).groupBy("duration").agg(*count_exprs)
    running_counts = with_running_aggregates(
        counts, dict.fromkeys(sample_filters, "sum"), ["duration"]
    )
    drift_by_state = running_counts.selectExpr(
        f"inline(array({', '.join(map(_build_drift_sql, phase.STATES))}))"
    )
    return drift_by_state.filter("n_old > 0 AND n_new > 0")


def _build_drift_sql(state: str) -> str:
    """Build the SQL aggregate over running duration counts that produces one state's `compute_drift` row."""
    old, new = f"old_{state}", f"new_{state}"

    def build_cdf_sql(sample: str) -> str:
        return f"try_divide({sample}_before + {sample}, {sample}_total)"

    def build_median_sql(sample: str) -> str:
        rank_conditions = (
            f"{sample}_before + {sample} >= ({sample}_total + {offset}) div 2"
            for offset in (1, 2)
        )
        return " + ".join(
            f"min(if({condition}, duration, null)) / 2" for condition in rank_conditions
        )

    return f"""('{state}' AS state, sum({old}) AS n_old, sum({new}) AS n_new,
                max(abs({build_cdf_sql(old)} - {build_cdf_sql(new)})) AS max_gap,
                {build_median_sql(old)} AS median_old, {build_median_sql(new)} AS median_new)"""
