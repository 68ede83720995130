"""Report computations, each transforming a tally into a small result table.

Recorded durations and counts are used without validation, and phases are not deduplicated.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, desc, expr, sort_array

from phaselens.analysis.jobs import get_top_jobs
from phaselens.analysis.patterns import compute_mask_time_totals, unpivot_pattern_times
from phaselens.functions import phase
from phaselens.operators.distribution import distribution
from phaselens.operators.ranking import top_k
from phaselens.schema import PATTERN_COUNT

# Histogram bucket edges for durations (in microseconds), patterns per phase and jobs per phase.
DURATION_EDGES = (
    0,
    1,
    100,
    1e3,
    5e3,
    1e4,
    2.5e4,
    5e4,
    7.5e4,
    1e5,
    5e5,
    1e6,
    1e7,
    1e8,
    2e9,
    2e10,
)
NPATTERNS_EDGES = tuple(range(PATTERN_COUNT + 1))
NJOBS_EDGES = (*range(0, 101, 10), 1_000, 100_000)


def active_duration(durations: DataFrame) -> DataFrame:
    """Compute the duration distribution of active phases. `n_total` counts all phases, for comparison."""
    return _duration_distribution_with_total(durations, idle=False)


def idle_duration(durations: DataFrame) -> DataFrame:
    """Compute the duration distribution of idle phases. `n_total` counts all phases, for comparison."""
    return _duration_distribution_with_total(durations, idle=True)


def alone_duration_by_pattern(single_patterns: DataFrame) -> DataFrame:
    """Compute the duration distribution of single-pattern phases per pattern, including idle and unknown ids."""
    counts = single_patterns.selectExpr("int(key) AS pattern", "value", "amount")
    return distribution(
        counts, "value", DURATION_EDGES, keys=["pattern"], weight="amount"
    )


def patterns_per_phase(pattern_counts: DataFrame) -> DataFrame:
    """Compute the distribution of recorded pattern counts across active phases."""
    return distribution(pattern_counts, "value", NPATTERNS_EDGES, weight="amount")


def jobs_per_phase(job_counts: DataFrame) -> DataFrame:
    """Compute the distribution of recorded job counts across active phases."""
    return distribution(job_counts, "value", NJOBS_EDGES, weight="amount")


def job_time_distribution(job_time: DataFrame) -> DataFrame:
    """Compute the distribution of total access time per job."""
    return distribution(_job_totals(job_time), "total_duration", DURATION_EDGES)


def top_jobs(job_time: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` jobs by access time."""
    return get_top_jobs(_job_totals(job_time), k)


def total_idle_time(idle_time: DataFrame) -> DataFrame:
    """Compute the file system's total idle time."""
    return idle_time.selectExpr("coalesce(sum(amount), 0) AS total_idle_duration")


def pattern_time_share(pattern_time: DataFrame) -> DataFrame:
    """Compute each known pattern's share of active time, alone and concurrent. Shares may sum to over 100%."""
    shares = {
        f"pct_{mode}": phase.percent(f"{mode}_duration", "active_duration")
        for mode in ("alone", "concurrent")
    }
    return _time_per_pattern(pattern_time).withColumns(shares)


def top_patterns(pattern_time: DataFrame, k: int = 10) -> DataFrame:
    """Return the `k` largest shares of active time, grouping patterns with identical total time into one row."""
    totals = _time_per_pattern(pattern_time).withColumn(
        "time", expr("alone_duration + concurrent_duration")
    )
    patterns_by_time = totals.groupBy("time", "active_duration").agg(
        sort_array(collect_list("pattern")).alias("ids")
    )
    return top_k(patterns_by_time, [desc("time")], k).select(
        "rank",
        phase.join_with_commas("ids").alias("patterns"),
        expr("size(ids) > 1 AS is_tie"),
        phase.percent("time", "active_duration").alias("pct_total"),
    )


def _duration_distribution_with_total(durations: DataFrame, idle: bool) -> DataFrame:
    counts = durations.selectExpr(
        f"if(key = {idle:d}, value, null) AS value", "amount", "amount AS n_total"
    )
    return distribution(
        counts, "value", DURATION_EDGES, folds={"n_total": "sum"}, weight="amount"
    ).fillna(0, "n_total")


def _job_totals(job_time: DataFrame) -> DataFrame:
    return job_time.filter("key IS NOT NULL").selectExpr(
        "key AS job_id", "amount AS total_duration"
    )


def _time_per_pattern(pattern_time: DataFrame) -> DataFrame:
    masks = pattern_time.selectExpr(
        "key AS mask", "value = 1 AS is_alone", "amount AS duration"
    )
    return unpivot_pattern_times(compute_mask_time_totals(masks))
