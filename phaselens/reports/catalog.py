"""Report definitions and the mapping from supported questions to reports."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame

from phaselens.functions import phase
from phaselens.operators.staging import materialize
from phaselens.reports import layout, results, tallies


@dataclass(frozen=True)
class Report:
    """Definition of a small result table that is written as a single sorted text file."""

    name: str
    title: str
    tally: tallies.Tally
    compute: Callable[[DataFrame], DataFrame]
    lines: Callable[[], Column]
    order: tuple[str, ...]
    draws_on: str = "active"
    """SQL predicate for the phases the report covers, using the columns available to a tally."""
    sets_aside: Callable[[], Column] | None = None
    """Builds a predicate matching well-formed phases that the report rejects."""

    def result(self, phases: DataFrame) -> DataFrame:
        """Compute the report's result from typed phases in a single scan."""
        return self.compute(materialize(tallies.compute_tallies(phases, [self.tally])))


REPORTS = {
    "1a": Report(
        name="active_duration",
        title="Duration of active phases, in microseconds",
        tally=tallies.DURATIONS,
        compute=results.active_duration,
        lines=partial(layout.profile, "%d of %d phases", "n", "n_total"),
        order=("bucket",),
    ),
    "1b": Report(
        name="idle_duration",
        title="Duration of idle phases, in microseconds",
        tally=tallies.DURATIONS,
        compute=results.idle_duration,
        lines=partial(layout.profile, "%d of %d phases", "n", "n_total"),
        order=("bucket",),
        draws_on="idle",
    ),
    "1c": Report(
        name="alone_duration_by_pattern",
        title="Duration of phases with a single pattern, in microseconds",
        tally=tallies.SINGLE_PATTERNS,
        compute=results.alone_duration_by_pattern,
        lines=partial(layout.profile, "pattern %d: %d phases", "pattern", "n"),
        order=("pattern", "bucket"),
        draws_on="single",
        sets_aside=phase.is_miscounted_single_pattern,
    ),
    "2": Report(
        name="patterns_per_phase",
        title="Patterns per active phase",
        tally=tallies.PATTERN_COUNTS,
        compute=results.patterns_per_phase,
        lines=partial(layout.profile, "%d phases", "n"),
        order=("bucket",),
    ),
    "3": Report(
        name="jobs_per_phase",
        title="Jobs per active phase",
        tally=tallies.JOB_COUNTS,
        compute=results.jobs_per_phase,
        lines=partial(layout.profile, "%d phases", "n"),
        order=("bucket",),
    ),
    "4a": Report(
        name="job_time_distribution",
        title="Total access time per job, in microseconds",
        tally=tallies.JOB_TIME,
        compute=results.job_time_distribution,
        lines=partial(layout.profile, "%d jobs", "n"),
        order=("bucket",),
    ),
    "4b": Report(
        name="top_jobs",
        title="Jobs with the most access time, in microseconds",
        tally=tallies.JOB_TIME,
        compute=results.top_jobs,
        lines=layout.ranked_job,
        order=("rank",),
    ),
    "5": Report(
        name="total_idle_time",
        title="Total idle time, in microseconds",
        tally=tallies.IDLE_TIME,
        compute=results.total_idle_time,
        lines=layout.idle_total,
        order=("total_idle_duration",),
        draws_on="idle",
    ),
    "6a": Report(
        name="pattern_time_share",
        title="Active time per pattern, in microseconds",
        tally=tallies.PATTERN_TIME,
        compute=results.pattern_time_share,
        lines=layout.pattern_share,
        order=("pattern",),
    ),
    "6b": Report(
        name="top_patterns",
        title="Patterns with the largest share of active time",
        tally=tallies.PATTERN_TIME,
        compute=results.top_patterns,
        lines=layout.ranked_patterns,
        order=("rank",),
    ),
}

EXPORT = "7"
EXPORT_PATTERN_COUNT = 4

QUESTIONS = {
    "1a": ("1a",),
    "1b": ("1b",),
    "1c": ("1c",),
    "2": ("2",),
    "3": ("3",),
    "4": ("4a", "4b"),
    "5": ("5",),
    "6": ("6a", "6b"),
    "7": (EXPORT,),
}


def reports_for(questions: Sequence[str]) -> list[str]:
    """Return the report ids for the given questions."""
    unknown = [question for question in questions if question not in QUESTIONS]
    if unknown or not questions:
        message = (
            f"unknown question {', '.join(map(repr, unknown))}"
            if unknown
            else "no question given"
        )
        raise ValueError(f"{message}; valid questions are {', '.join(QUESTIONS)}")
    return [
        report_id
        for question in QUESTIONS
        if question in questions
        for report_id in QUESTIONS[question]
    ]


def folder_name(report_id: str, patterns: Sequence[int] = ()) -> str:
    """Return a report's folder name. The export folder name is suffixed with the searched pattern ids."""
    if report_id != EXPORT:
        return f"{report_id}_{REPORTS[report_id].name}"
    if len(patterns) != EXPORT_PATTERN_COUNT or not all(
        isinstance(pattern, int) for pattern in patterns
    ):
        raise ValueError(
            f"question {EXPORT} needs exactly {EXPORT_PATTERN_COUNT} pattern ids, not {list(patterns)}"
        )
    return "_".join([EXPORT, "phases_with_patterns", *map(str, patterns)])
