"""Queries that analyse the stored trace."""

from pyspark.sql import DataFrame, SparkSession

from phaselens.analysis import (
    contention,
    durations,
    jobs,
    load,
    patterns,
    sampling,
    sketches,
    timeline,
)
from phaselens.analysis.background import compute_background_load
from phaselens.analysis.partners import PartnerGraph
from phaselens.analysis.search import SavedSearches
from phaselens.plans.presentation import write_and_read_back
from phaselens.sources.tables import (
    read_batch_jobs,
    read_io_patterns,
    read_pattern_searches,
    read_phase_lines,
    read_phases,
)
from phaselens.sources.trace_text import parse_phases


def duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute twelve exact duration percentiles for active and idle phases, including both extreme tails."""
    return durations.compute_percentiles(read_phases(spark, data_dir))


def duration_histogram_custom_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute phase counts and total time per state, in duration buckets from a microsecond to an hour."""
    return durations.compute_histogram_by_state(read_phases(spark, data_dir))


def pattern_duration_alone_vs_concurrent(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Compare each pattern's duration statistics when it occurs alone and with other patterns."""
    return durations.compare_alone_and_concurrent(read_phases(spark, data_dir))


def longest_phases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 longest active phases and the 100 longest idle phases."""
    return durations.get_longest_phases(read_phases(spark, data_dir))


def compare_head_and_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ten equal-sized chronological slices of the trace."""
    return durations.summarize_time_slices(read_phases(spark, data_dir))


def duration_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift of durations in the trace text relative to the stored trace."""
    return durations.compute_drift(
        read_phases(spark, data_dir), parse_phases(read_phase_lines(spark, data_dir))
    )


def job_access_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total access time per job, for accounting."""
    return jobs.compute_access_totals(read_phases(spark, data_dir))


def job_duration_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact duration statistics per job."""
    return jobs.duration_profiles(read_phases(spark, data_dir))


def top_jobs_per_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the jobs with the ten highest access times for each pattern, including ties."""
    return jobs.get_top_jobs_per_pattern(read_phases(spark, data_dir))


def job_shared_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each job's exclusive time, shared time, and time with shared phases split evenly."""
    return jobs.compute_shared_time(read_phases(spark, data_dir))


def job_dominant_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the pattern with the largest share of each job's access time."""
    return jobs.find_dominant_pattern(read_phases(spark, data_dir))


def job_burst_rhythm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each job's I/O bursts and the typical interval between them."""
    return jobs.burst_rhythm(read_phases(spark, data_dir))


def job_io_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each logged job's access time as a fraction of its run time."""
    return jobs.compute_io_fraction(
        read_phases(spark, data_dir), read_batch_jobs(spark, data_dir)
    )


def project_usage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up access time by user and project, with subtotals and a grand total."""
    return jobs.compute_usage_rollup(
        read_phases(spark, data_dir), read_batch_jobs(spark, data_dir)
    )


def application_pattern_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the I/O patterns of each declared application."""
    return jobs.build_application_profiles(
        read_phases(spark, data_dir), read_batch_jobs(spark, data_dir)
    )


def job_time_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all jobs by access time, with their cumulative share of the total."""
    return jobs.compute_time_concentration(read_phases(spark, data_dir))


def job_top_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each job, return the three jobs with the most concurrent file system access time."""
    return PartnerGraph(read_phases(spark, data_dir)).top_partners()


def job_background_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the load from other jobs over each job's entire run."""
    return compute_background_load(
        read_phases(spark, data_dir), read_batch_jobs(spark, data_dir)
    )


def job_contention_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of jobs that contended for the file system, directly or transitively."""
    return contention.find_contention_groups(read_phases(spark, data_dir))


def job_contention_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each job's PageRank in the file system contention graph."""
    return contention.compute_contention_pagerank(read_phases(spark, data_dir))


def phases_of_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all phases with pattern 1, flagged as alone or concurrent."""
    return patterns.get_phases_with_pattern(read_phases(spark, data_dir), pattern=1)


def batch_pattern_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and total time of the phases that match each saved search."""
    return SavedSearches(read_pattern_searches(spark, data_dir)).totals(
        read_phases(spark, data_dir)
    )


def weekly_pattern_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pattern's weekly share and rank."""
    return patterns.compute_weekly_trend(read_phases(spark, data_dir))


def pattern_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of patterns that co-occur, and whether they do so more than expected by chance."""
    return patterns.compute_cooccurrence(read_phases(spark, data_dir))


def pattern_set_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank exact pattern combinations by total time."""
    return patterns.rank_pattern_sets(read_phases(spark, data_dir))


def frequent_pattern_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine all pattern itemsets with at least 1% support among active phases."""
    return patterns.mine_frequent_itemsets(read_phases(spark, data_dir))


def pattern_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine high-confidence association rules in which a frequent itemset implies one additional pattern."""
    return patterns.mine_association_rules(read_phases(spark, data_dir))


def pattern_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between patterns, including the idle state."""
    return patterns.count_transitions(read_phases(spark, data_dir))


def read_write_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each month's active time into read, write and mixed I/O."""
    return patterns.compute_read_write_mix(
        read_phases(spark, data_dir), read_io_patterns(spark, data_dir)
    )


def timeline_gaps_and_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps and overlaps in the trace timeline."""
    return timeline.find_gaps_and_overlaps(read_phases(spark, data_dir))


def busy_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the contiguous busy periods of the file system."""
    return timeline.busy_periods(read_phases(spark, data_dir))


def longest_state_stretches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 longest contiguous intervals for each of the active, idle and unrecorded states."""
    return timeline.get_longest_state_intervals(read_phases(spark, data_dir))


def idle_time_with_running_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the jobs and nodes running at the start of each idle phase."""
    return timeline.count_running_jobs_when_idle(
        read_phases(spark, data_dir), read_batch_jobs(spark, data_dir)
    )


def daily_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute busy and idle time per day."""
    return load.daily_utilization(read_phases(spark, data_dir))


def daily_recording_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute active, idle and unrecorded wall-clock time per day, counting overlaps once."""
    return load.compute_daily_coverage(read_phases(spark, data_dir))


def weekday_hour_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the load for each hour of the week, to identify off-peak times."""
    return load.weekday_hour_load(read_phases(spark, data_dir))


def time_weighted_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of time spent at or above each level of job concurrency."""
    return load.compute_concurrency_distribution(read_phases(spark, data_dir))


def peak_load_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 five-minute windows with the highest load."""
    return load.find_peak_windows(read_phases(spark, data_dir))


def daily_load_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days whose active phase count deviates from that of the preceding days."""
    return load.detect_daily_anomalies(read_phases(spark, data_dir))


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate duration quartiles and tail quantiles per pattern in a single pass, within 0.1% rank error."""
    return sketches.estimate_duration_quantiles(read_phases(spark, data_dir))


def approx_distinct_jobs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write monthly sketches of each pattern's jobs, and estimate distinct job counts per month and overall."""
    monthly_sketches_df = sketches.build_monthly_job_sketches(
        read_phases(spark, data_dir)
    )
    return sketches.estimate_distinct_jobs(
        write_and_read_back(monthly_sketches_df, output)
    )


def approx_heavy_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter jobs by phase count, in a single pass with bounded memory."""
    return sketches.find_heavy_hitter_jobs(read_phases(spark, data_dir))


def sample_phases_by_day(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return a weighted, stratified sample of 50 active and 50 idle phases per day."""
    sample_df = write_and_read_back(
        sampling.sample_by_day(read_phases(spark, data_dir)), output
    )
    return sample_df.select(
        "state", "start_us", "end_us", "day", "stratum_size", "weight"
    )
