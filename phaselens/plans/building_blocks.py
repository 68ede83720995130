"""Intermediate report steps, exposed as standalone queries for inspecting and debugging results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, desc, expr

from phaselens.analysis import jobs
from phaselens.analysis.durations import (
    select_state_durations,
    select_padded_state_durations,
    select_single_pattern_durations,
)
from phaselens.analysis.patterns import compute_pattern_times
from phaselens.functions import phase
from phaselens.functions.trace_line import HEADER, raw_field
from phaselens.operators.distribution import distribution, histogram
from phaselens.operators.order_statistics import (
    MEDIAN_RANKS,
    QUARTILE_RANKS,
    median,
    order_statistics,
)
from phaselens.operators.ranking import top_k, top_k_with_ties
from phaselens.plans.presentation import stringify_arrays, resolve_output_folder
from phaselens.plans.reports import SEARCHED_PATTERNS
from phaselens.reports.catalog import EXPORT, folder_name
from phaselens.reports.results import DURATION_EDGES
from phaselens.reports.runner import ReportOptions, write_reports
from phaselens.schema import ORIGIN_SCHEMA, PHASE_SCHEMA, PHASE_KEY, TRACE_LINE_SCHEMA
from phaselens.sources import trace_text
from phaselens.sources.tables import read_phase_lines, read_phases

EXAMINED_PATTERN = 1


def raw_trace_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nine fields of each well-formed trace line as raw strings."""
    lines = trace_text.classify_lines(read_phase_lines(spark, data_dir)).filter(
        trace_text.is_well_formed()
    )
    return lines.select(
        *ORIGIN_SCHEMA.names,
        *(raw_field(name).alias(name) for name in PHASE_SCHEMA.names),
    )


def parsed_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the trace text into typed phases without storing them."""
    return stringify_arrays(trace_text.parse_phases(read_phase_lines(spark, data_dir)))


def lines_without_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out header lines, regardless of their position in the trace text."""
    lines = trace_text.classify_lines(read_phase_lines(spark, data_dir))
    return lines.filter(col("kind") != HEADER).select(TRACE_LINE_SCHEMA.names)


def top_jobs_report_text(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the top jobs report and read it back with line numbers."""
    return trace_text.read_trace_files(
        spark, _write_report_folder(spark, data_dir, "4b", output)
    ).drop("file_name")


def exported_phase_text(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the phases with patterns 1, 2, 3 and 4, and read the lines back."""
    return trace_text.read_trace_files(
        spark, _write_report_folder(spark, data_dir, EXPORT, output), numbered=False
    ).select("line")


def phase_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recorded duration of each phase."""
    return read_phases(spark, data_dir).select(*PHASE_KEY, "duration")


def phase_pattern_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recorded pattern count of each phase."""
    return read_phases(spark, data_dir).select(*PHASE_KEY, "npatterns")


def phase_job_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recorded job count of each phase."""
    return read_phases(spark, data_dir).select(*PHASE_KEY, "njobs")


def durations_by_single_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pattern and duration of each single-pattern phase."""
    return select_single_pattern_durations(read_phases(spark, data_dir))


def durations_of_one_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the durations of phases whose only pattern is 1."""
    return select_single_pattern_durations(read_phases(spark, data_dir)).filter(
        col("pattern") == EXAMINED_PATTERN
    )


def durations_by_job_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each active phase into one row per job entry, with the phase duration."""
    return jobs.explode_job_entries(read_phases(spark, data_dir))


def idle_phases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the phases in which the file system was idle."""
    return stringify_arrays(read_phases(spark, data_dir).filter(phase.is_idle()))


def active_phases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the phases in which the file system was in use."""
    return stringify_arrays(read_phases(spark, data_dir).filter(phase.is_active()))


def phases_with_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the phases that contain pattern 1."""
    return stringify_arrays(
        read_phases(spark, data_dir).filter(phase.has_pattern(EXAMINED_PATTERN))
    )


def phases_with_pattern_alone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the phases whose pattern array contains only pattern 1."""
    return stringify_arrays(
        read_phases(spark, data_dir).filter(phase.has_pattern_alone(EXAMINED_PATTERN))
    )


def phases_with_pattern_among_others(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the phases whose pattern array has multiple entries, including pattern 1."""
    return stringify_arrays(
        read_phases(spark, data_dir).filter(
            phase.has_pattern_among_others(EXAMINED_PATTERN)
        )
    )


def phases_counting_one_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the phases with a recorded pattern count of one, regardless of their pattern array."""
    return stringify_arrays(
        read_phases(spark, data_dir).filter(phase.has_pattern_count_one())
    )


def parsed_phases_with_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the trace text and return the phases with patterns 1, 2, 3 and 4, along with their source lines."""
    phases = trace_text.parse_phases(read_phase_lines(spark, data_dir))
    return stringify_arrays(phases.filter(phase.has_all_patterns(SEARCHED_PATTERNS)))


def active_phase_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active and total phase counts."""
    return read_phases(spark, data_dir).agg(
        count_if(phase.is_active()).alias("n"), count("*").alias("n_total")
    )


def duration_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, min, max and mean of durations per state. Empty states get count 0 and null statistics."""
    aggregations = {"n": count, "min_value": F.min, "max_value": F.max, "mean": avg}
    by_state = select_padded_state_durations(read_phases(spark, data_dir)).groupBy(
        "state"
    )
    return by_state.agg(
        *(agg_func("duration").alias(name) for name, agg_func in aggregations.items())
    )


def duration_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the durations per state, returning 0 for a state with no phases."""
    by_state = select_padded_state_durations(read_phases(spark, data_dir)).groupBy(
        "state"
    )
    return by_state.agg(expr("coalesce(sum(duration), 0) AS total"))


def duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the phase count and total time for each duration bucket used by the reports."""
    return histogram(read_phases(spark, data_dir), "duration", DURATION_EDGES)


def duration_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median duration per state."""
    middle_values = order_statistics(
        select_state_durations(read_phases(spark, data_dir)),
        "duration",
        MEDIAN_RANKS,
        ["state"],
    )
    return middle_values.select("state", median().alias("median"))


def duration_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact first and third duration quartiles per state."""
    durations = select_state_durations(read_phases(spark, data_dir))
    return order_statistics(durations, "duration", QUARTILE_RANKS, ["state"]).select(
        "state", *QUARTILE_RANKS
    )


def durations_at_fixed_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 1,000th shortest and 1,000th longest durations."""
    ranks = {"thousandth_shortest": "1000", "thousandth_longest": "n - 999"}
    return order_statistics(read_phases(spark, data_dir), "duration", ranks).select(
        "n", *ranks
    )


def duration_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the duration histogram and summary statistics for active and idle phases combined."""
    return distribution(read_phases(spark, data_dir), "duration", DURATION_EDGES)


def duration_distribution_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the duration histogram and summary statistics per state."""
    return distribution(
        select_state_durations(read_phases(spark, data_dir)),
        "duration",
        DURATION_EDGES,
        ["state"],
    )


def time_per_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total access time per job."""
    return jobs.compute_job_totals(read_phases(spark, data_dir))


def time_per_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each known pattern's active time, both alone and concurrent with other patterns."""
    return compute_pattern_times(read_phases(spark, data_dir))


def share_per_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each known pattern's total share of active time, whether alone or concurrent."""
    share = phase.percent("alone_duration + concurrent_duration", "active_duration")
    return compute_pattern_times(read_phases(spark, data_dir)).select(
        "pattern", share.alias("pct_total")
    )


def most_often_listed_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten jobs by number of entries in active phases."""
    totals = jobs.compute_access_totals(read_phases(spark, data_dir))
    return top_k(totals, [desc("n_entries"), "job_id"], 10).select(
        "rank", "job_id", "n_entries"
    )


def most_crowded_phases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all phases with one of the ten highest job counts, including ties."""
    job_counts = (
        read_phases(spark, data_dir)
        .filter("njobs IS NOT NULL")
        .select(*PHASE_KEY, "njobs")
    )
    return top_k_with_ties(job_counts, "njobs", 10).select(
        "rank", *PHASE_KEY, "njobs", "is_tie"
    )


def _write_report_folder(
    spark: SparkSession, data_dir: str, report: str, output: str | None
) -> str:
    output_root = resolve_output_folder(spark, output)
    write_reports(
        read_phase_lines(spark, data_dir),
        [report],
        output_root,
        ReportOptions(SEARCHED_PATTERNS),
    )
    return f"{output_root}/{folder_name(report, SEARCHED_PATTERNS)}"
