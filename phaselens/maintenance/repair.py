"""Repair of consistency audit violations, and quarantine of rows that cannot be repaired without data loss."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from phaselens.functions import phase
from phaselens.operators.joins import lookup_join
from phaselens.schema import IDLE, NO_JOB, PATTERN_COUNT, PHASE_SCHEMA, PHASE_KEY

# The fields of a repaired phase, in the order used to rank conflicting rows.
_CONTENT_COLUMNS = ("njobs", "npatterns", "jobs", "patterns", "days")


def repair_phases(phases: DataFrame) -> DataFrame:
    """Return a trace that satisfies every consistency rule, with one row per key and its `source_rows` count.

    Durations and counts are recomputed from the interval and the arrays. Arrays are sorted, deduplicated
    and stripped of nulls and unknown ids, and an idle phase keeps only its sentinel values. When rows with
    the same key conflict, the one with the most jobs, then the most patterns, is kept. Rows that end before
    they start are invalid intervals and are dropped. `quarantined_phases` returns the rows that lose data this way.
    """
    grouped = phases.filter("end_us >= start_us").groupBy(*PHASE_KEY)
    deduplicated = grouped.agg(
        F.max(_repaired_content()).alias("kept"), count("*").alias("source_rows")
    )
    fields = (
        f"kept.{name}" for name in ("patterns", "npatterns", "jobs", "njobs", "days")
    )
    return deduplicated.selectExpr(
        *PHASE_KEY,
        "end_us - start_us AS duration",
        *fields,
        "size(kept.days) AS ndays",
        "source_rows",
    )


def quarantined_phases(phases: DataFrame, repaired: DataFrame) -> DataFrame:
    """Return the original rows with data missing from the `repaired` trace, tagged with the first matching `reason`.

    The reasons are 'reversed_interval', 'superseded' (by a conflicting row with the same key), 'unknown_pattern',
    and 'work_while_idle' (patterns or jobs alongside the idle sentinel).
    """
    duplicate_keys = repaired.filter("source_rows > 1").select(
        *PHASE_KEY, xxhash64(*_CONTENT_COLUMNS).alias("winner")
    )
    has_activity = (size(phase.sorted_distinct("patterns")) > 1) | (
        size(phase.known_jobs()) > 0
    )
    reason = (
        when(expr("end_us < start_us"), "reversed_interval")
        .when(col("winner") != xxhash64(_repaired_content()), "superseded")
        .when(
            expr(
                f"array_min(patterns) < {IDLE} OR array_max(patterns) >= {PATTERN_COUNT}"
            ),
            "unknown_pattern",
        )
        .when(phase.is_idle() & has_activity, "work_while_idle")
    )
    classified = lookup_join(phases, duplicate_keys, PHASE_KEY, "left").select(
        *PHASE_SCHEMA.names, reason.alias("reason")
    )
    return classified.filter("reason IS NOT NULL")


def _repaired_content() -> Column:
    patterns = F.filter(
        phase.sorted_distinct("patterns"),
        lambda pattern_id: pattern_id.between(0, PATTERN_COUNT - 1),
    )
    jobs = sort_array(phase.known_jobs())
    days = phase.sorted_distinct("days")
    idle = lit(0), lit(0), expr(f"array({NO_JOB}L)"), expr(f"array({IDLE})"), days
    active = size(jobs), size(patterns), jobs, patterns, days
    idle, active = (
        struct(*(value.alias(name) for name, value in zip(_CONTENT_COLUMNS, fields)))
        for fields in (idle, active)
    )
    return when(phase.is_idle(), idle).otherwise(active)
