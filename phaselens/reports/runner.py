"""The report job: reads trace lines and writes one output folder per report.

The text is scanned once into a `TraceDigest`, regardless of how many summary reports are requested. The reports
are then computed from the digest and written concurrently. The export is a simple filter with its own scan.
"""

from collections.abc import Callable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import ExitStack
from dataclasses import dataclass
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, posexplode, struct

from phaselens.functions.trace_line import parse_export_key
from phaselens.operators.staging import materialize
from phaselens.reports.catalog import EXPORT, REPORTS, Report, folder_name, reports_for
from phaselens.reports.digest import TraceDigest, TraceExport
from phaselens.schema import PHASE_KEY, REJECTED_LINE_SCHEMA
from phaselens.sources import folders, trace_text
from phaselens.sources.text_output import write_ordered_file
from phaselens.sources.versioned import VersionedTable

SUMMARY_FILE = "_summary.json"
"""Holds a report's counts. It is written last, so a report folder without it is incomplete."""

_INPUT_METADATA_FILE = "_input.json"
_MALFORMED_VERSION, _MISCOUNTED_VERSION = 0, 1


@dataclass(frozen=True)
class ReportOptions:
    """Options for one run of the report job."""

    patterns: Sequence[int] = ()
    """The four pattern ids that the export searches for."""
    single_file: bool = False
    """Write the export as one file in time order instead of in parallel."""
    strict: bool = False
    """Fail on a malformed line, before writing anything, instead of quarantining it."""
    resume: bool = False
    """Skip completed folders and write the rest, instead of failing if any output folder exists."""


def answer_questions(
    lines: DataFrame,
    questions: Sequence[str],
    root: str,
    options: ReportOptions = ReportOptions(),
) -> DataFrame:
    """Write the reports for the questions under `root`, and list them with their sizes."""
    report_ids = reports_for(questions)
    write_reports(lines, report_ids, root, options)
    return list_outputs(lines.sparkSession, report_ids, root, options.patterns)


def write_reports(
    lines: DataFrame,
    report_ids: Sequence[str],
    root: str,
    options: ReportOptions = ReportOptions(),
) -> dict[str, DataFrame]:
    """Write each report to its own folder under `root`, and return the written results by report id.

    A root holds the reports of a single trace, so input that differs from an earlier run's is rejected.
    """
    spark = lines.sparkSession
    pending = _pending_folders(spark, report_ids, root, options)
    summary_ids = [report_id for report_id in pending if report_id != EXPORT]
    with ExitStack() as stack, ThreadPoolExecutor(len(pending) + 1) as pool:

        def submit(task: Callable, *args) -> Future:
            return pool.submit(inheritable_thread_target(spark)(task), *args)

        export_future = None
        if EXPORT in pending:
            staging_path = stack.enter_context(folders.draft_folder(spark, root))
            export_future = submit(TraceExport, lines, options.patterns, staging_path)
        # Both scans read every line, so an export-only run needs no digest.
        scan_result = (
            export_future.result()
            if export_future and not summary_ids
            else TraceDigest(lines, summary_ids)
        )
        _check_input(spark, scan_result, root, options.strict)
        quarantine_future = submit(_set_aside, spark, scan_result, root)

        def write_output(report_id: str, folder: str) -> DataFrame:
            folders.prepare_for_write(spark, folder, SUMMARY_FILE)
            if report_id == EXPORT:
                source = export_future.result()
                result = _write_export(spark, source, folder, options.single_file)
            else:
                source = scan_result
                result = _write_report(REPORTS[report_id], source, folder)
            # Mark the report complete only after the lines it excludes have been quarantined.
            quarantine_future.result()
            folders.write_json(
                spark,
                f"{folder}/{SUMMARY_FILE}",
                _build_summary(report_id, source.counts),
            )
            return result

        write_futures = {
            report_id: submit(write_output, report_id, folder)
            for report_id, folder in pending.items()
        }
    return {report_id: future.result() for report_id, future in write_futures.items()}


def quarantine_table(spark: SparkSession, root: str) -> VersionedTable:
    """Return the table of lines rejected by the reports under `root`. Resuming a run adds no duplicates."""
    return VersionedTable(spark, f"{root}/_set_aside", REJECTED_LINE_SCHEMA)


def list_outputs(
    spark: SparkSession,
    report_ids: Sequence[str],
    root: str,
    patterns: Sequence[int] = (),
) -> DataFrame:
    """Return the folder, output line count and input phase count of each completed report."""

    def summarize_output(report_id: str) -> DataFrame:
        name = folder_name(report_id, patterns)
        n_phases = folders.read_json(spark, f"{root}/{name}/{SUMMARY_FILE}")["n_phases"]
        return _read_lines(spark, f"{root}/{name}").selectExpr(
            f"'{report_id}' AS report",
            f"'{name}' AS folder",
            "count(*) AS n_lines",
            f"{n_phases:d}L AS n_phases",
        )

    return reduce(DataFrame.unionByName, map(summarize_output, report_ids))


def _pending_folders(
    spark: SparkSession, report_ids: Sequence[str], root: str, options: ReportOptions
) -> dict[str, str]:
    paths = {
        report_id: f"{root}/{folder_name(report_id, options.patterns)}"
        for report_id in report_ids
    }
    if options.resume:
        return {
            report_id: path
            for report_id, path in paths.items()
            if not folders.exists(spark, f"{path}/{SUMMARY_FILE}")
        }
    existing = [folder for folder in paths.values() if folders.exists(spark, folder)]
    if existing:
        raise FileExistsError(f"refusing to overwrite {', '.join(existing)}")
    return paths


def _check_input(
    spark: SparkSession, source: TraceDigest | TraceExport, root: str, strict: bool
) -> None:
    if strict and source.counts["n_malformed"]:
        trace_text.fail_on_rejected(source.malformed())
    fingerprint = {name: source.counts[name] for name in ("n_lines", "checksum")}
    path = f"{root}/{_INPUT_METADATA_FILE}"
    if not folders.exists(spark, path):
        folders.write_json(spark, path, fingerprint)
    elif folders.read_json(spark, path) != fingerprint:
        raise ValueError(
            f"{root} holds reports on a different trace; give this one a new folder"
        )


def _set_aside(
    spark: SparkSession, source: TraceDigest | TraceExport, root: str
) -> None:
    if source.counts["n_malformed"]:
        quarantine_table(spark, root).write(_MALFORMED_VERSION, source.malformed())
    if source.counts.get("n_miscounted"):
        quarantine_table(spark, root).write(_MISCOUNTED_VERSION, source.miscounted())


def _build_summary(report_id: str, counts: dict[str, int]) -> dict[str, int]:
    n_malformed = counts["n_malformed"]
    n_unusable = (
        counts["n_miscounted"]
        if report_id != EXPORT and REPORTS[report_id].sets_aside
        else 0
    )
    return {
        "n_phases": counts[report_id],
        "n_malformed": n_malformed,
        "n_set_aside": n_malformed + n_unusable,
    }


def _write_report(report: Report, digest: TraceDigest, folder: str) -> DataFrame:
    result = materialize(report.compute(digest.tally(report.tally)))
    body = result.select(
        struct(*report.order).alias("place"),
        posexplode(report.lines()).alias("index", "line"),
    )
    title = result.sparkSession.range(1, numPartitions=1).select(
        lit(report.title).alias("line")
    )
    write_ordered_file(
        body.unionByName(title, allowMissingColumns=True), ["place", "index"], folder
    )
    return result


def _write_export(
    spark: SparkSession, export: TraceExport, folder: str, single_file: bool
) -> DataFrame:
    def read_matches(source: str) -> DataFrame:
        return _read_lines(spark, source).select(*parse_export_key(), "line")

    if single_file:
        write_ordered_file(read_matches(export.folder), [*PHASE_KEY, "line"], folder)
    else:
        folders.move(spark, export.folder, folder)
    return read_matches(folder)


def _read_lines(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.text(folders.escaped(folder), lineSep="\n").toDF("line")
