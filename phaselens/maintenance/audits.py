"""Data quality checks for the inputs that reports assume are valid: raw text, stored rows and job ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, expr, when

from phaselens.functions import phase, trace_line
from phaselens.operators.joins import lookup_join
from phaselens.operators.staging import materialize_with_metrics
from phaselens.schema import IDLE, NO_JOB, PATTERN_COUNT, PHASE_SCHEMA, PHASE_KEY
from phaselens.sources import trace_text

_LINE_COUNTERS = {
    "n_blank": trace_line.BLANK,
    "n_header": trace_line.HEADER,
    "n_short": trace_line.SHORT,
    "n_bad_number": trace_line.BAD_NUMBER,
    "n_phases": trace_line.WELL_FORMED,
}

_ARRAY_COLUMNS = ("patterns", "jobs", "days")

# Each predicate is true when a row violates the rule. `<array>_entries` is the array with nulls removed.
_ROW_RULES = {
    "null_value": " OR ".join(
        [
            *(f"{name} IS NULL" for name in PHASE_SCHEMA.names),
            *(f"size({name}) > size({name}_entries)" for name in _ARRAY_COLUMNS),
        ]
    ),
    "negative_duration": "duration < 0",
    "duration_mismatch": "duration IS NOT NULL AND NOT duration <=> try_subtract(end_us, start_us)",
    "pattern_count": "active AND npatterns != size(patterns_entries)",
    "job_count": "active AND njobs != size(jobs_entries)",
    "mixed_idle": "NOT active AND array_min(patterns) != array_max(patterns)",
    "unknown_pattern": f"array_min(patterns) < {IDLE} OR array_max(patterns) >= {PATTERN_COUNT}",
    "repeated_id": " OR ".join(
        f"size(array_distinct({name}_entries)) < size({name}_entries)"
        for name in _ARRAY_COLUMNS[:2]
    ),
}


def audit_files(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Summarize each trace file: line counts by kind, the first malformed line and the time range of its phases.

    With `strict`, a malformed line raises `MalformedTraceError` with the file name and line number.
    """
    classified = trace_text.classify_lines(lines)
    if strict:
        trace_text.require_well_formed(classified)
    parsed = trace_text.with_fields(classified, PHASE_KEY)
    return parsed.groupBy("file_name").agg(
        count("*").alias("n_lines"),
        *(
            expr(f"count_if(kind = '{kind}') AS {counter}")
            for counter, kind in _LINE_COUNTERS.items()
        ),
        F.min(when(trace_text.is_malformed(), col("line_no"))).alias("first_bad_line"),
        F.min("start_us").alias("first_start_us"),
        F.max("end_us").alias("last_end_us"),
    )


def audit_phases(phases: DataFrame) -> DataFrame:
    """Count the rows that violate each consistency rule, in a single scan."""
    compacted_arrays = {
        f"{name}_entries": expr(f"array_compact(coalesce({name}, array()))")
        for name in _ARRAY_COLUMNS
    }
    prepared = phases.withColumns({**compacted_arrays, "active": phase.is_active()})
    flags = prepared.selectExpr(
        *PHASE_KEY,
        *(f"{predicate} AS {rule}" for rule, predicate in _ROW_RULES.items()),
    )
    per_key = flags.groupBy(*PHASE_KEY).agg(
        expr("count(*) AS n_rows"),
        expr("if(count(*) > 1, count(*), 0) AS repeated_key"),
        *(expr(f"count_if({rule}) AS {rule}") for rule in _ROW_RULES),
    )
    counts_sql = ", ".join(
        f"'{rule}', coalesce(sum({rule}), 0)" for rule in (*_ROW_RULES, "repeated_key")
    )
    totals = per_key.selectExpr(
        f"map({counts_sql}) AS tallies", "coalesce(sum(n_rows), 0) AS n_rows"
    )
    return totals.selectExpr("explode(tallies) AS (rule, violations)", "n_rows")


def reconcile_with_log(phases: DataFrame, batch_jobs: DataFrame) -> DataFrame:
    """Return a reconciliation status for every job in the trace or the scheduler log.

    A job is 'unlogged' if it appears only in the trace, 'untraced' if it has no active phase,
    'outside_run' if any phases extend beyond its logged run (counted in `n_outside`), and otherwise 'ok'.
    """
    runs = batch_jobs.selectExpr(
        "job_id",
        "unix_micros(started_at) AS run_start",
        "unix_micros(ended_at) AS run_end",
    )
    runs, n_runs = materialize_with_metrics(
        runs.filter(col("job_id") != NO_JOB).distinct(), "count(*)"
    )
    job_phases = phases.filter(phase.is_active()).select(
        *PHASE_KEY, explode(phase.known_jobs()).alias("job_id")
    )
    flags = lookup_join(job_phases, runs, ["job_id"], "left", n_runs).selectExpr(
        "job_id",
        "true AS traced",
        "start_us < run_start OR end_us > run_end AS outside",
    )
    flags = flags.unionByName(
        runs.selectExpr("job_id", "false AS traced", "false AS outside")
    )
    status_sql = """CASE WHEN every(traced) THEN 'unlogged' WHEN NOT any(traced) THEN 'untraced'
                     WHEN any(outside) THEN 'outside_run' ELSE 'ok' END"""
    return flags.groupBy("job_id").agg(
        expr(status_sql).alias("status"),
        count_if("traced").alias("n_phases"),
        count_if("outside").alias("n_outside"),
    )
