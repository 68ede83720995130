"""Per-application I/O profiles, used to classify unlabelled jobs and detect anomalous ones."""

from datetime import datetime

from pyspark.ml.feature import StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    element_at,
    expr,
    lit,
    log10,
    sqrt,
    struct,
)

from phaselens.functions.instants import to_micros
from phaselens.learning.features import (
    extract_job_features,
    mean_vector,
    squared_distance,
)
from phaselens.learning.logistic import fit_logistic_regression
from phaselens.operators.joins import lookup_join
from phaselens.operators.order_statistics import quartile_summary
from phaselens.operators.staging import materialize, materialize_with_metrics

# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349

# The scored features and the minimum spread of each. The floor keeps tiny deviations from
# scoring as anomalies when an application's jobs are nearly identical.
_MIN_SPREAD = {
    "pattern_mix": 0.05,
    "phase_length": 0.1,
    "phase_count": 0.1,
    "patterns_per_phase": 0.1,
}

# Shrinks anomaly scores towards zero: a score is halved when the job's evidence equals this many unshared phases.
_SHRINKAGE_PSEUDOCOUNT = 5


def classify_jobs(
    phases: DataFrame, batch_jobs: DataFrame, train_before: datetime
) -> DataFrame:
    """Predict the application of logged, traced jobs from their I/O features using multinomial logistic regression.

    Trains on jobs that declare an application and were submitted before `train_before`.
    Returns all other jobs, with null predictions if the training set is empty.
    """
    is_training = f"app IS NOT NULL AND unix_micros(submitted_at) < {to_micros(train_before)} AS is_training"
    logged_jobs = batch_jobs.selectExpr("job_id", "app", is_training).distinct()
    features_sql = "concat(transform(presence, share -> sqrt(share)), array(log_duration, patterns_per_phase, ln(n_phases)))"
    # Round away floating-point noise from the summation order so that training is reproducible.
    features = expr(f"transform({features_sql}, x -> rint(x * 1e6) / 1e6) AS features")
    jobs, n_training = materialize_with_metrics(
        extract_job_features(phases)
        .join(logged_jobs, "job_id")
        .select(*logged_jobs.columns, features),
        "count_if(is_training)",
    )
    training_df = jobs.filter("is_training")
    scoring_df = jobs.filter("NOT is_training")
    if not n_training:
        return scoring_df.selectExpr(
            "job_id",
            "app",
            "string(null) AS predicted_app",
            "double(null) AS confidence",
        )

    indexer = StringIndexer(
        inputCol="app", outputCol="label", stringOrderType="alphabetAsc"
    ).fit(training_df)
    probabilities = fit_logistic_regression(
        indexer.transform(training_df), "features", "label", penalty=0.01
    )
    predicted_index = expr("int(array_position(chances, array_max(chances)))")
    return scoring_df.withColumn("chances", probabilities).select(
        "job_id",
        "app",
        element_at(lit(indexer.labels), predicted_index).alias("predicted_app"),
        array_max("chances").alias("confidence"),
    )


def detect_anomalous_jobs(
    phases: DataFrame,
    batch_jobs: DataFrame,
    threshold: float = 3.5,
    min_peers: int = 10,
) -> DataFrame:
    """Score each traced job that declares an application by its deviation from that application's baseline.

    Four features are scored: the distance of the job's pattern mix from the application's centroid,
    log phase duration, log phase count, and patterns per phase. The baseline is each feature's median
    and interquartile range, which are robust to outliers. `trait` is the feature with the largest
    deviation, reported with its `value`, the median as `typical` and the deviation in robust standard
    deviations as `score`. `is_unusual` is true if the score exceeds `threshold`, and null if the
    application has fewer than `min_peers` jobs.
    """
    labelled_jobs = (
        batch_jobs.filter("app IS NOT NULL").select("job_id", "app").distinct()
    )
    jobs = materialize(extract_job_features(phases).join(labelled_jobs, "job_id"))
    centroids, n_apps = materialize_with_metrics(
        jobs.groupBy("app").agg(mean_vector("presence").alias("centre")), "count(*)"
    )
    features = lookup_join(jobs, centroids, ["app"], table_rows=n_apps).withColumns(
        {
            "pattern_mix": sqrt(squared_distance("presence", "centre")),
            "phase_length": col("log_duration"),
            "phase_count": log10("n_phases"),
        }
    )
    features = materialize(
        features.unpivot(
            ["job_id", "app", "n_phases", "evidence"],
            list(_MIN_SPREAD),
            "trait",
            "value",
        )
    )

    min_spreads_sql = ", ".join(
        f"'{feature}', {min_spread}D" for feature, min_spread in _MIN_SPREAD.items()
    )
    baselines = quartile_summary(features, "value", ["app", "trait"]).selectExpr(
        "app",
        "trait",
        "n AS n_peers",
        "median AS typical",
        f"greatest((q3 - q1) / {_NORMAL_IQR}, map({min_spreads_sql})[trait]) AS spread",
    )
    # The pattern mix deviation is one-sided: being unusually close to the centroid is not an anomaly.
    deviation_sql = (
        "if(trait = 'pattern_mix', greatest(value - typical, 0), abs(value - typical))"
    )
    scored = lookup_join(
        features, baselines, ["app", "trait"], table_rows=n_apps * len(_MIN_SPREAD)
    ).withColumn(
        "score",
        expr(
            f"{deviation_sql} / spread * evidence / (evidence + {_SHRINKAGE_PSEUDOCOUNT})"
        ),
    )
    max_scores = scored.groupBy("job_id", "app", "n_phases", "n_peers").agg(
        F.max(struct("score", "trait", "value", "typical")).alias("worst")
    )
    is_unusual = expr(
        f"if(n_peers >= {min_peers:d}, worst.score > {threshold:f}, null) AS is_unusual"
    )
    return max_scores.select(
        "job_id", "app", "n_phases", "n_peers", "worst.*", is_unusual
    )
