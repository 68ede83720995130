"""Queries that write the standard reports from trace text or compute the same results from the stored trace."""

from pyspark.sql import DataFrame, SparkSession

from phaselens.functions.phase import has_all_patterns
from phaselens.plans.presentation import stringify_arrays, resolve_output_folder
from phaselens.reports.catalog import EXPORT, QUESTIONS, REPORTS, reports_for
from phaselens.reports.runner import ReportOptions, answer_questions, write_reports
from phaselens.sources.tables import read_phase_lines, read_phases

SEARCHED_PATTERNS = (1, 2, 3, 4)


def report_active_duration(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report the duration distribution of active phases, with active and total phase counts."""
    return _run_report(spark, data_dir, "1a", output)


def report_idle_duration(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report the duration distribution of idle phases, with idle and total phase counts."""
    return _run_report(spark, data_dir, "1b", output)


def report_alone_duration_by_pattern(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report the duration distribution of single-pattern phases, per pattern."""
    return _run_report(spark, data_dir, "1c", output)


def report_patterns_per_phase(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report the distribution of pattern counts across active phases."""
    return _run_report(spark, data_dir, "2", output)


def report_jobs_per_phase(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report the distribution of job counts across active phases."""
    return _run_report(spark, data_dir, "3", output)


def report_job_time_distribution(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report the distribution of total access time per job."""
    return _run_report(spark, data_dir, "4a", output)


def report_top_jobs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report the top ten jobs by access time."""
    return _run_report(spark, data_dir, "4b", output)


def report_total_idle_time(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report the file system's total idle time."""
    return _run_report(spark, data_dir, "5", output)


def report_pattern_time_share(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report each pattern's share of active time, both alone and concurrent with other patterns."""
    return _run_report(spark, data_dir, "6a", output)


def report_top_patterns(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report the ten largest pattern shares, with tied patterns in one row."""
    return _run_report(spark, data_dir, "6b", output)


def export_phases_with_patterns(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the phases that contain all of patterns 1, 2, 3 and 4."""
    return _run_report(spark, data_dir, EXPORT, output)


def run_all_reports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the reports for all nine questions and list the eleven output folders.

    The idle time report runs first, as the quickest check that the trace is readable. The run then
    resumes with any reports that are still missing.
    """
    lines = read_phase_lines(spark, data_dir)
    output_root = resolve_output_folder(spark, output)
    options = ReportOptions(SEARCHED_PATTERNS, resume=True)
    write_reports(lines, reports_for(["5"]), output_root, options)
    return answer_questions(lines, list(QUESTIONS), output_root, options)


def stored_active_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the duration distribution of active phases in the stored trace."""
    return REPORTS["1a"].result(read_phases(spark, data_dir))


def stored_idle_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the duration distribution of idle phases in the stored trace."""
    return REPORTS["1b"].result(read_phases(spark, data_dir))


def stored_alone_duration_by_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the duration distribution of single-pattern phases in the stored trace, per pattern."""
    return REPORTS["1c"].result(read_phases(spark, data_dir))


def stored_patterns_per_phase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of pattern counts across active phases in the stored trace."""
    return REPORTS["2"].result(read_phases(spark, data_dir))


def stored_jobs_per_phase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of job counts across active phases in the stored trace."""
    return REPORTS["3"].result(read_phases(spark, data_dir))


def stored_job_time_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of total access time per job in the stored trace."""
    return REPORTS["4a"].result(read_phases(spark, data_dir))


def stored_top_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten jobs by access time in the stored trace."""
    return REPORTS["4b"].result(read_phases(spark, data_dir))


def stored_total_idle_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total idle time in the stored trace."""
    return REPORTS["5"].result(read_phases(spark, data_dir))


def stored_pattern_time_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pattern's share of active time in the stored trace."""
    return REPORTS["6a"].result(read_phases(spark, data_dir))


def stored_top_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest pattern shares in the stored trace."""
    return REPORTS["6b"].result(read_phases(spark, data_dir))


def stored_phases_with_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored phases that contain all of patterns 1, 2, 3 and 4."""
    return stringify_arrays(
        read_phases(spark, data_dir).filter(has_all_patterns(SEARCHED_PATTERNS))
    )


def _run_report(
    spark: SparkSession, data_dir: str, report: str, output: str | None
) -> DataFrame:
    lines = read_phase_lines(spark, data_dir)
    return write_reports(
        lines,
        [report],
        resolve_output_folder(spark, output),
        ReportOptions(SEARCHED_PATTERNS),
    )[report]
