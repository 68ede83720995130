"""Command-line interface. Run `python -m phaselens`, or `spark-submit phaselens/__main__.py` on a cluster."""

import argparse
import inspect
import sys
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from phaselens import schema
from phaselens.maintenance.audits import audit_files
from phaselens.maintenance.loading import TraceStore, write_combined_trace
from phaselens.maintenance.slicing import write_slices
from phaselens.plans import named_queries
from phaselens.reports.catalog import QUESTIONS, folder_name, reports_for
from phaselens.reports.runner import ReportOptions, answer_questions
from phaselens.session import build_session
from phaselens.sources.trace_text import read_trace_files
from phaselens.streaming.alerts import PatternWatch
from phaselens.streaming.ingest import FeedUpsert, TraceFileIngest
from phaselens.streaming.monitors import (
    FeedDelay,
    HourlyActivity,
    PatternShares,
    TopJobs,
)
from phaselens.streaming.sessions import JobSessions
from phaselens.streaming.sources import watch_folder, watch_trace_files

_DEFAULT_SHOW_ROWS = 50

_watch_phases = partial(watch_folder, schema=schema.PHASE_SCHEMA)
_watch_feed = partial(watch_folder, schema=schema.CHANGE_SCHEMA)

# Maps each streaming job name to its (job class, source reader).
_STREAMS = {
    "trace_ingest": (TraceFileIngest, watch_trace_files),
    "feed_upsert": (FeedUpsert, _watch_feed),
    "feed_delay": (FeedDelay, _watch_feed),
    "pattern_shares": (PatternShares, _watch_phases),
    "top_jobs": (TopJobs, _watch_phases),
    "hourly_activity": (HourlyActivity, _watch_phases),
    "job_sessions": (JobSessions, _watch_phases),
    "pattern_watch": (PatternWatch, _watch_phases),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(argv)
    try:
        options.run(options)
    except (ValueError, FileExistsError) as error:
        print(f"phaselens: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="phaselens", description="Analyse the I/O phase trace of a file system."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    input_args, output_args, strict_args, result_args = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    input_args.add_argument(
        "--input",
        action="append",
        required=True,
        help="trace file, folder or glob; may be repeated",
    )
    output_args.add_argument("--output", required=True, help="folder to write to")
    strict_args.add_argument(
        "--strict",
        action="store_true",
        help="fail on a malformed line, naming file and line",
    )
    result_args.add_argument(
        "--save",
        help="write the whole result to this new Parquet folder instead of showing it",
    )
    result_args.add_argument(
        "--rows",
        type=int,
        default=_DEFAULT_SHOW_ROWS,
        help="how many rows of the result to show",
    )

    report_parser = add_command(
        "report", _run_report, input_args, output_args, strict_args
    )
    report_parser.add_argument(
        "questions", nargs="+", help=f"any of {', '.join(QUESTIONS)}"
    )
    report_parser.add_argument(
        "--patterns",
        nargs="+",
        type=int,
        default=(),
        help="the four pattern ids for question 7",
    )
    report_parser.add_argument(
        "--single-file",
        action="store_true",
        help="write the export of question 7 as one file",
    )
    report_parser.add_argument(
        "--resume",
        action="store_true",
        help="keep finished reports and write the missing ones",
    )
    add_command("load", _run_load, input_args, output_args, strict_args)
    add_command("audit", _run_audit, input_args, strict_args, result_args)
    add_command("combine", _run_combine, input_args, output_args)
    split_parser = add_command("split", _split, input_args, output_args, result_args)
    split_parser.add_argument(
        "--bytes", type=int, required=True, help="the size of a slice"
    )
    stream_parser = add_command("stream", _run_stream, output_args, result_args)
    stream_parser.add_argument("job", choices=_STREAMS)
    stream_parser.add_argument(
        "--watch", required=True, help="folder in which Parquet or trace files arrive"
    )
    stream_parser.add_argument(
        "--every", help="keep running, with a batch per interval such as '1 minute'"
    )
    stream_parser.add_argument(
        "--files-per-batch", type=int, help="take in at most this many files at a time"
    )
    stream_parser.add_argument(
        "--searches", help="the Parquet table of saved searches, for pattern_watch"
    )
    add_command("list", _list_queries)
    query_parser = add_command("query", _run_query, result_args)
    query_parser.add_argument(
        "name",
        choices=named_queries(),
        metavar="name",
        help="one of those that `list` shows",
    )
    query_parser.add_argument(
        "--data", required=True, help="folder of the input tables"
    )
    query_parser.add_argument(
        "--output", help="folder for the tables or reports of a query that writes"
    )
    return parser


def _run_report(options: argparse.Namespace) -> None:
    """Answer standard questions about trace text, with one folder per report."""
    for report in reports_for(options.questions):
        folder_name(report, options.patterns)
    lines = read_trace_files(build_session(), options.input, numbered=options.strict)
    report_options = ReportOptions(
        options.patterns, options.single_file, options.strict, options.resume
    )
    answer_questions(lines, options.questions, options.output, report_options).show(
        truncate=False
    )


def _run_load(options: argparse.Namespace) -> None:
    """Add trace text to a typed table and a quarantine."""
    spark = build_session()
    TraceStore(spark, options.output).load(
        read_trace_files(spark, options.input), options.strict
    )


def _run_audit(options: argparse.Namespace) -> None:
    """Count the lines of each trace file by kind, and show the files with the most faults first."""
    file_stats = audit_files(
        read_trace_files(build_session(), options.input), options.strict
    )
    _save_or_show(
        file_stats.orderBy(
            (file_stats.n_short + file_stats.n_bad_number).desc(), "file_name"
        ),
        options,
    )


def _run_combine(options: argparse.Namespace) -> None:
    """Write overlapping trace files as one trace with each phase once."""
    combined = write_combined_trace(
        read_trace_files(build_session(), options.input), options.output
    )
    combined.selectExpr(
        "count(*) AS phases", "sum(copies) AS lines", "count_if(conflict) AS conflicts"
    ).show()


def _split(options: argparse.Namespace) -> None:
    """Cut trace text, in time order, into slices of a given size."""
    slices = write_slices(
        read_trace_files(build_session(), options.input), options.output, options.bytes
    )
    _save_or_show(slices.orderBy("slice"), options)


def _run_stream(options: argparse.Namespace) -> None:
    """Start or resume a streaming job, and show its result once it has caught up."""
    job_class, read_stream = _STREAMS[options.job]
    if (job_class is PatternWatch) != bool(options.searches):
        raise ValueError("pattern_watch, and no other job, needs --searches")
    spark = build_session()
    searches = (
        [spark.read.schema(schema.PATTERN_SEARCH_SCHEMA).parquet(options.searches)]
        if options.searches
        else []
    )
    job = job_class(spark, options.output, *searches)
    job.start(
        read_stream(spark, options.watch, files_per_batch=options.files_per_batch),
        options.every,
    ).awaitTermination()
    _save_or_show(job.result(), options)


def _list_queries(_: argparse.Namespace) -> None:
    """List the named queries."""
    for name, query in named_queries().items():
        print(f"{name:38}{inspect.getdoc(query).splitlines()[0]}")


def _run_query(options: argparse.Namespace) -> None:
    """Run a named query on a folder of Parquet tables."""
    query = named_queries()[options.name]
    if options.output and "output" not in inspect.signature(query).parameters:
        raise ValueError(
            f"{options.name} writes nothing; use --save to keep its result"
        )
    _save_or_show(
        query(
            build_session(),
            options.data,
            **({"output": options.output} if options.output else {}),
        ),
        options,
    )


def _save_or_show(result: DataFrame, options: argparse.Namespace) -> None:
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(options.rows, truncate=False)
