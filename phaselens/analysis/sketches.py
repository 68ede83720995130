"""Approximate aggregations with known error bounds. Tasks build fixed-size sketches, and only those are shuffled."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_n_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    map_from_arrays,
)

from phaselens.analysis.jobs import explode_known_jobs
from phaselens.functions import phase
from phaselens.functions.instants import utc_month
from phaselens.functions.pattern_set import is_known
from phaselens.operators.staging import materialize_with_metrics
from phaselens.schema import IDLE, NO_JOB

# A KLL sketch of this size has a rank error below 0.02% at 99% confidence, a fifth of the documented bound.
_QUANTILE_SKETCH_SIZE = 16_384

# 2**14 HyperLogLog registers have a standard error of 0.8%, a sixth of the documented bound.
_DISTINCT_SKETCH_BITS = 14

_SKETCHES_PER_MERGE = 512


def estimate_duration_quantiles(
    phases: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate duration quantiles per known pattern and for idle (-1), as observed values within 0.1% rank error."""
    durations = phases.filter("duration IS NOT NULL").select(
        "duration", "patterns", phase.is_idle().alias("idle")
    )
    pattern_durations = durations.selectExpr(
        "*", f"explode(if(idle, array({IDLE}), array_distinct(patterns))) AS pattern"
    )
    # Merge sketches in two stages so that no task receives one from every input partition.
    sketches = (
        pattern_durations.filter(col("idle") | is_known())
        .withColumn("share", expr(f"spark_partition_id() div {_SKETCHES_PER_MERGE}"))
        .groupBy("pattern", "share")
        .agg(kll_sketch_agg_bigint("duration", _QUANTILE_SKETCH_SIZE).alias("sketch"))
        .groupBy("pattern")
        .agg(kll_merge_agg_bigint("sketch", _QUANTILE_SKETCH_SIZE).alias("sketch"))
    )
    quantiles = kll_sketch_get_quantile_bigint(
        "sketch", lit([percentile / 100 for percentile in percentiles])
    )
    exploded_quantiles = explode(
        map_from_arrays(lit(list(percentiles)), quantiles)
    ).alias("percent", "duration")
    estimates = sketches.select(
        "pattern", exploded_quantiles, kll_sketch_get_n_bigint("sketch").alias("n")
    )
    return estimates.select("pattern", "percent", "n", "duration")


def build_monthly_job_sketches(phases: DataFrame) -> DataFrame:
    """Build a HyperLogLog `sketch` of the job ids in active phases per known pattern and month (e.g. '2025-03').

    `n_phases` counts the active phases with a known job. The result is small and meant to be stored.
    `estimate_distinct_jobs` can merge any subset of its rows.
    """
    sketch = hll_sketch_agg("job_id", _DISTINCT_SKETCH_BITS).alias("sketch")
    return (
        phases.filter(phase.is_active())
        .select(
            utc_month("start_us").alias("month"),
            "patterns",
            phase.known_jobs().alias("jobs"),
        )
        .selectExpr("month", "jobs", "explode(array_distinct(patterns)) AS pattern")
        .filter(is_known())
        .selectExpr("month", "pattern", "posexplode(jobs) AS (entry, job_id)")
        .groupBy("pattern", "month")
        .agg(expr("count_if(entry = 0) AS n_phases"), sketch)
        .selectExpr(
            "pattern",
            "regexp_replace(string(month), '-01$', '') AS period",
            "n_phases",
            "sketch",
        )
    )


def estimate_distinct_jobs(sketches: DataFrame) -> DataFrame:
    """Estimate distinct jobs per pattern within 5%, by month and overall ('all'), from `build_monthly_job_sketches`."""
    return (
        sketches.withColumn("period", expr("explode(array(period, 'all'))"))
        .groupBy("pattern", "period")
        .agg(
            F.sum("n_phases").alias("n_phases"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("n_jobs"),
        )
    )


def find_heavy_hitter_jobs(phases: DataFrame, one_in: int = 2_000) -> DataFrame:
    """Find jobs that account for more than 1 / `one_in` of the `n_total` job occurrences in active phases.

    Each task maintains a Misra-Gries summary of 2 * `one_in` counters. `n_phases` undercounts by at most
    half the threshold, and no job below half the threshold is reported.
    """
    max_counters = 2 * one_in

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        job_ids = np.empty(0, np.int64)
        counts = np.empty(0, np.int64)
        n_seen = 0
        for batch in batches:
            n_seen += batch.num_rows
            job_ids, inverse_indices = np.unique(
                np.concatenate([job_ids, batch.column(0).to_numpy()]),
                return_inverse=True,
            )
            counts = np.bincount(
                inverse_indices, np.concatenate([counts, np.ones(batch.num_rows)])
            ).astype(np.int64)
            if len(job_ids) > max_counters:
                counts -= np.partition(counts, -max_counters - 1)[-max_counters - 1]
                job_ids = job_ids[counts > 0]
                counts = counts[counts > 0]
        # Assign the discarded counts to NO_JOB so that the counts still sum to the number of input rows.
        yield pa.record_batch(
            {
                "job_id": np.append(job_ids, NO_JOB),
                "n": np.append(counts, n_seen - counts.sum()),
            }
        )

    summaries = explode_known_jobs(phases.filter(phase.is_active())).mapInArrow(
        summarize_partition, "job_id bigint, n bigint"
    )
    job_counts = summaries.groupBy("job_id").agg(F.sum("n").alias("n_phases"))
    job_counts, n_total = materialize_with_metrics(
        job_counts, "coalesce(sum(n_phases), 0)"
    )
    heavy_hitters = job_counts.filter(
        f"job_id != {NO_JOB} AND n_phases > {n_total // max_counters}"
    )
    return heavy_hitters.selectExpr("*", f"{n_total}L AS n_total")
