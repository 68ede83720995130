"""Sessionization of each job's file system activity."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, when

from phaselens.analysis.jobs import explode_known_jobs
from phaselens.functions import phase
from phaselens.functions.instants import DAY, MINUTE, period_index
from phaselens.operators.joins import lookup_join
from phaselens.operators.running import aggregate_columns
from phaselens.operators.staging import materialize
from phaselens.sources.partitioned import DAYS_PER_PARTITION, PartitionStats, KeyedTable
from phaselens.streaming.job import StreamJob

_SESSION_AGGREGATIONS = {
    "first_start_us": "min",
    "last_start_us": "max",
    "n_phases": "sum",
    "total_duration": "sum",
}


class JobSessions(StreamJob):
    """Sessionize each job's active phases by start time. A gap of more than `gap_us` starts a new session.

    Each micro-batch is pre-aggregated to one partial session per job and `gap_us` time bucket, then merged
    with only the stored sessions within `gap_us` of it. Stored sessions are split at midnight, so each sort
    is bounded by one day of one job, regardless of how long the job runs.
    """

    reads = ("start_us", "duration", "patterns", "jobs")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        gap_us: int = MINUTE,
        days_per_part: int = DAYS_PER_PARTITION,
    ):
        super().__init__(spark, folder)
        self.gap_us = gap_us
        self.sessions = KeyedTable(
            spark,
            f"{folder}/sessions",
            ", ".join(f"{name} bigint" for name in ("job_id", *_SESSION_AGGREGATIONS)),
            keys=["job_id", "first_start_us"],
            instant="first_start_us",
            days_per_part=days_per_part,
        )
        self._day = period_index("first_start_us", DAY).alias("day")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return explode_known_jobs(
            stream_df.filter(phase.is_active()), "start_us", "duration"
        ).selectExpr(
            "job_id",
            "start_us AS first_start_us",
            "start_us AS last_start_us",
            "1L AS n_phases",
            "coalesce(duration, 0) AS total_duration",
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        buckets_df = batch_df.groupBy(
            "job_id", self._day, period_index("first_start_us", self.gap_us)
        ).agg(*aggregate_columns(_SESSION_AGGREGATIONS))
        incoming_df = materialize(
            buckets_df.selectExpr(
                "job_id", "day", *_SESSION_AGGREGATIONS, "true AS is_new"
            )
        )
        stored_df = self._stored_near(incoming_df, batch_id).selectExpr(
            "job_id", "day", *_SESSION_AGGREGATIONS, "false AS is_new"
        )
        self.sessions.apply(batch_id, self._changes(incoming_df.union(stored_df)))

    def result(self) -> DataFrame:
        """Return all sessions, including open ones. Only partial sessions near midnight still need merging."""
        partials_df = self.sessions.read()
        gap = self.gap_us
        is_near_midnight = expr(
            f"pmod(first_start_us, {DAY}) < {gap:d} OR pmod(last_start_us, {DAY}) >= {DAY - gap:d}"
        )
        merged_df = (
            self._labelled(partials_df.filter(is_near_midnight), "job_id")
            .groupBy("job_id", "session")
            .agg(*aggregate_columns(_SESSION_AGGREGATIONS))
        )
        return partials_df.filter(~is_near_midnight).union(merged_df.drop("session"))

    def _stored_near(self, incoming_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the stored sessions within `gap_us` of the incoming time range for the same job and day."""
        incoming_stats = self.sessions.extents(incoming_df).items()
        scan_ranges = {
            partition: PartitionStats(n, first - first % DAY, last + 2 * self.gap_us)
            for partition, (n, first, last) in incoming_stats
        }
        bounds_df = incoming_df.groupBy("job_id", "day").agg(
            (F.min("first_start_us") - self.gap_us).alias("earliest"),
            (F.max("last_start_us") + self.gap_us).alias("latest"),
        )
        stored_df = self.sessions.read_within(scan_ranges, before=batch_id).select(
            "*", self._day
        )
        candidates_df = lookup_join(
            stored_df,
            bounds_df,
            ["job_id", "day"],
            table_rows=sum(stats.n_rows for _, stats in incoming_stats),
        )
        return candidates_df.filter(
            "last_start_us >= earliest AND first_start_us <= latest"
        )

    def _labelled(self, partials_df: DataFrame, *keys: str) -> DataFrame:
        """Sessionize the partial sessions by `keys`, adding each session's start time as the `session` column."""
        window = Window.partitionBy(*keys).orderBy("first_start_us")
        prev_max_start = F.max("last_start_us").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        session_start = when(
            col("first_start_us") - prev_max_start <= self.gap_us, None
        ).otherwise(col("first_start_us"))
        return partials_df.withColumn("opens", session_start).withColumn(
            "session", F.max("opens").over(window)
        )

    def _changes(self, partials_df: DataFrame) -> DataFrame:
        """Return upserts for new or extended sessions, and deletes for the stored sessions merged into them."""
        # Every row contributes to its merged session. A stored row with a different start also deletes its old key.
        target_keys = "if(is_new OR first_start_us = session, array(session), array(session, first_start_us))"
        return (
            self._labelled(partials_df, "job_id", "day")
            .withColumn("target", explode(expr(target_keys)))
            .groupBy("job_id", "day", "target")
            .agg(
                *aggregate_columns(_SESSION_AGGREGATIONS),
                expr("any(target != session) AS deleted"),
                expr("any(is_new) AS has_grown"),
            )
            .filter("deleted OR has_grown")
        )
