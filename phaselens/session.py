"""A Spark session configured for trace analysis. The library also works with any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Checkpoints hold only intermediate results, so Spark may clean them up once they are unreferenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterations and micro-batches repeat their plans. These two settings let them reuse the compiled code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Lets a task write phases and rejected lines concurrently without sorting them first.
    "spark.sql.maxConcurrentOutputFileWriters": "2",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Start or join a session. The master, sizing and `spark.checkpoint.dir` are the cluster's to set."""
    return (
        SparkSession.builder.appName("phaselens")
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )
