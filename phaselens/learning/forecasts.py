"""Forecasts for the scheduler: job access time and the probability of a long I/O pause."""

from datetime import datetime

from pyspark.ml import Pipeline
from pyspark.ml.feature import FeatureHasher, VarianceThresholdSelector, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from phaselens.analysis.jobs import compute_positive_job_totals
from phaselens.functions import phase
from phaselens.functions.instants import to_micros
from phaselens.functions.pattern_set import pattern_mask
from phaselens.learning.convergence import warn_unconverged
from phaselens.learning.logistic import fit_logistic_regression
from phaselens.operators.joins import lookup_join
from phaselens.operators.staging import materialize_with_metrics
from phaselens.schema import KNOWN_PATTERNS, PHASE_KEY

_MAX_ITERATIONS = 500

# The ridge penalty as a prior sample size: a category with about this many jobs has its coefficient shrunk by half.
_RIDGE_PRIOR_JOBS = 60

# Features for the pause model, derived from the phases that end when the pause starts.
_PAUSE_FEATURES = (
    *(f"getbit(mask, {pattern})" for pattern in KNOWN_PATTERNS),
    "log1p(bit_count(mask))",
    "int(after_idle)",
    "int(length = 0)",
    "log1p(length)",
    "log1p(njobs)",
)


def predict_access_time(
    phases: DataFrame,
    batch_jobs: DataFrame,
    train_before: datetime,
    hash_buckets: int = 1 << 18,
) -> DataFrame:
    """Predict each job's log access time from its submission metadata using ridge regression.

    Trains on logged jobs with positive access time that were submitted before `train_before`.
    Returns the later jobs, with a null `predicted_log` only if the training set is empty.
    Categorical features are hashed into `hash_buckets` to handle unseen values. Unused buckets are
    dropped. Spark solves exactly for up to a few thousand coefficients and uses L-BFGS beyond that.
    """
    requests = batch_jobs.selectExpr(
        "job_id",
        "user_name",
        "project",
        "queue",
        "app",
        "ln(greatest(nodes, 1)) AS log_nodes",
        "ln(greatest(wall_limit_s, 1)) AS log_limit",
        "double(wall_limit_s IS NULL) AS no_limit",
        f"unix_micros(submitted_at) < {to_micros(train_before)} AS is_training",
    ).distinct()
    totals = compute_positive_job_totals(phases).selectExpr(
        "job_id", "ln(total_duration) AS log_total"
    )
    jobs, n_training = materialize_with_metrics(
        requests.join(totals, "job_id"), "count_if(is_training)"
    )
    scoring_df = jobs.filter("NOT is_training")
    if not n_training:
        return scoring_df.selectExpr(
            "job_id", "log_total", "double(null) AS predicted_log"
        )

    penalty = _RIDGE_PRIOR_JOBS / n_training
    stages = [
        FeatureHasher(
            inputCols=["app", "queue", "user_name", "project"],
            outputCol="hashed",
            numFeatures=hash_buckets,
        ),
        VarianceThresholdSelector(featuresCol="hashed", outputCol="names"),
        VectorAssembler(
            inputCols=["names", "log_nodes", "log_limit", "no_limit"],
            outputCol="features",
        ),
        LinearRegression(
            labelCol="log_total",
            regParam=penalty,
            standardization=False,
            maxIter=_MAX_ITERATIONS,
        ),
    ]
    model = Pipeline(stages=stages).fit(jobs.filter("is_training"))
    if model.stages[-1].summary.totalIterations >= _MAX_ITERATIONS:
        warn_unconverged("the ridge regression", _MAX_ITERATIONS)
    return model.transform(scoring_df).selectExpr(
        "job_id", "log_total", "prediction AS predicted_log"
    )


def predict_long_pauses(
    phases: DataFrame, train_until: datetime, long_us: int = 100_000
) -> DataFrame:
    """Predict, at the start of each file system pause, the `probability` that it will last at least `long_us`.

    Trains a logistic regression on pauses that ended by `train_until` and scores those that start at
    or after it. Features come only from the phases that end exactly when the pause starts, which can
    indicate, for example, that a checkpoint has just been written. If the training set is empty,
    the probability is 0.5.
    """
    cutoff = to_micros(train_until)
    intervals = phases.filter(phase.has_positive_span())
    pauses = intervals.filter(phase.is_idle()).select(*PHASE_KEY).distinct()
    enriched_pauses = lookup_join(
        pauses, _summarize_preceding_phases(intervals), ["start_us"]
    )
    enriched_pauses, n_training, n_long = materialize_with_metrics(
        enriched_pauses.selectExpr(
            "*",
            f"end_us - start_us >= {long_us:d} AS is_long",
            f"end_us <= {cutoff} AS is_training",
        ),
        "count_if(is_training)",
        "count_if(is_training AND is_long)",
    )
    examples = enriched_pauses.withColumn(
        "features", expr(f"array({', '.join(_PAUSE_FEATURES)})")
    )
    scoring_df = examples.filter(f"start_us >= {cutoff}")
    if n_long in (0, n_training):
        return scoring_df.select(
            *PHASE_KEY,
            "is_long",
            lit((n_long + 1) / (n_training + 2)).alias("probability"),
        )

    probabilities = fit_logistic_regression(
        examples.filter("is_training"), "features", "is_long", penalty=0.002
    )
    return scoring_df.select(
        *PHASE_KEY, "is_long", probabilities[1].alias("probability")
    )


def _summarize_preceding_phases(intervals: DataFrame) -> DataFrame:
    """For each pause start time `start_us`, aggregate the phases that end at that time."""
    phase_ends = intervals.select(
        expr("end_us - start_us AS length"),
        expr("end_us AS start_us"),
        phase.is_idle().alias("after_idle"),
        pattern_mask(),
        "njobs",
    )
    pause_starts = intervals.filter(phase.is_idle()).selectExpr(
        "start_us", "true AS wanted"
    )
    summaries = (
        phase_ends.unionByName(pause_starts, allowMissingColumns=True)
        .groupBy("start_us")
        .agg(
            expr("any(wanted) AS wanted"),
            expr("any(after_idle) <=> true AS after_idle"),
            expr("coalesce(bit_or(mask), 0) AS mask"),
            expr("coalesce(max(length), 0) AS length"),
            expr("greatest(max(njobs), 0) AS njobs"),
        )
    )
    return summaries.filter("wanted").drop("wanted")
