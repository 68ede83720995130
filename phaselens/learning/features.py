"""Job-level feature extraction for the models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, size

from phaselens.analysis.jobs import explode_known_jobs
from phaselens.functions import phase
from phaselens.functions.pattern_set import pattern_mask, sum_per_pattern
from phaselens.schema import KNOWN_PATTERNS


def compute_pattern_mixes(phases: DataFrame) -> DataFrame:
    """Compute the `mix` of each job with a known pattern: active phase counts per pattern, normalised to sum to 1."""
    counts = (
        explode_known_jobs(phases.filter(phase.is_active()), pattern_mask())
        .groupBy("job_id")
        .agg(
            sum_per_pattern("1").alias("counts"), expr("sum(bit_count(mask)) AS total")
        )
    )
    return counts.filter("total > 0").selectExpr(
        "job_id", "transform(counts, n -> n / total) AS mix"
    )


def extract_job_features(phases: DataFrame) -> DataFrame:
    """Compute I/O features for each job id listed in an active phase.

    `presence` is the fraction of the job's phases with each known pattern, and `log_duration` is their
    mean log10 duration. The trace does not attribute patterns to individual jobs, so phases shared by
    more jobs are heavily down-weighted. `evidence` is the total weight, where a single-job phase counts as 1.
    """
    job_ids = phase.sorted_distinct("jobs")
    phase_features = phases.filter(phase.is_active()).select(
        "jobs",
        pattern_mask(),
        F.pow(size(job_ids), -4).alias("weight"),
        expr("log10(greatest(duration, 1)) AS log_duration"),
    )
    job_phases = phase_features.withColumn("job_id", explode(job_ids))
    job_features = job_phases.groupBy("job_id").agg(
        expr("count(*) AS n_phases"),
        expr("sum(weight) AS evidence"),
        expr("sum(weight * log_duration) / sum(weight) AS log_duration"),
        expr("sum(weight * bit_count(mask)) / sum(weight) AS patterns_per_phase"),
        sum_per_pattern("weight").alias("presence"),
    )
    return job_features.withColumn(
        "presence", expr("transform(presence, weight -> weight / evidence)")
    )


def mean_vector(vector_col: str) -> Column:
    """Aggregate arrays with one entry per known pattern into their element-wise mean."""
    return expr(
        f"array({', '.join(f'avg({vector_col}[{pattern}])' for pattern in KNOWN_PATTERNS)})"
    )


def squared_distance(left: str, right: str) -> Column:
    """Return the squared Euclidean distance between two array columns."""
    return expr(
        f"aggregate(zip_with({left}, {right}, (a, b) -> (a - b) * (a - b)), 0D, (total, x) -> total + x)"
    )
