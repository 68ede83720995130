"""Machine learning queries over the trace. Predictions cover the period after `TRAINING_END`."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from phaselens.learning.applications import classify_jobs, detect_anomalous_jobs
from phaselens.learning.clusters import cluster_jobs
from phaselens.learning.forecasts import predict_access_time, predict_long_pauses
from phaselens.learning.neighbours import find_similar_jobs
from phaselens.learning.regimes import detect_regimes
from phaselens.learning.time_scales import fit_time_scales
from phaselens.sources.tables import read_batch_jobs, read_phases

TRAINING_END = datetime(2025, 5, 1, tzinfo=UTC)


def cluster_jobs_by_pattern_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group jobs into eight clusters by pattern mix."""
    return cluster_jobs(read_phases(spark, data_dir))


def classify_job_application(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the application from I/O features for unlabelled jobs and jobs after the training cutoff."""
    return classify_jobs(
        read_phases(spark, data_dir), read_batch_jobs(spark, data_dir), TRAINING_END
    )


def predict_job_access_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a job's access time from features available at submission."""
    return predict_access_time(
        read_phases(spark, data_dir), read_batch_jobs(spark, data_dir), TRAINING_END
    )


def predict_long_idle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict whether an idle period will last at least 100 ms."""
    return predict_long_pauses(read_phases(spark, data_dir), TRAINING_END)


def fit_duration_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit separate three-component mixture models to active and idle durations."""
    return fit_time_scales(read_phases(spark, data_dir))


def detect_workload_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment the timeline into regimes that differ in load or pattern mix."""
    return detect_regimes(read_phases(spark, data_dir))


def detect_unusual_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each job's deviation from its application's baseline and flag outliers."""
    return detect_anomalous_jobs(
        read_phases(spark, data_dir), read_batch_jobs(spark, data_dir)
    )


def similar_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each job, find five jobs with a very similar pattern mix."""
    return find_similar_jobs(read_phases(spark, data_dir))
