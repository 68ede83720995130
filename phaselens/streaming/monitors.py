"""Streaming aggregations. Each job republishes a small summary table after every micro-batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, desc, expr

from phaselens.analysis.jobs import get_top_jobs, compute_job_totals
from phaselens.analysis.patterns import (
    unpivot_pattern_times,
    compute_pattern_time_totals,
)
from phaselens.functions import phase
from phaselens.functions.instants import DAY, HOUR, period_start, utc_day
from phaselens.operators.staging import materialize
from phaselens.schema import PHASE_SCHEMA, PHASE_KEY
from phaselens.sources.partitioned import (
    DAYS_PER_PARTITION,
    KeyedTable,
    PartitionedTable,
    insert_new_keys,
)
from phaselens.sources.versioned import VersionedTable, empty_dataframe
from phaselens.streaming.job import StreamJob, merge_aggregates, publish_state


class PatternShares(StreamJob):
    """Track each known pattern's active time, alone and concurrent with others. The state is a single row of sums."""

    reads = ("duration", "patterns")
    output_mode = "complete"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        duration_schema = (
            "alone_duration bigint, concurrent_duration bigint, active_duration bigint"
        )
        self.shares = VersionedTable(
            spark,
            f"{folder}/shares",
            f"pattern int, {duration_schema}, pct_total double",
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return compute_pattern_time_totals(stream_df)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        publish_state(self.shares, batch_id, _compute_shares(batch_df))

    def result(self) -> DataFrame:
        """Return the current shares. Before the first batch, every pattern has a row with no recorded time."""
        if self.shares.versions():
            return self.shares.latest()
        return _compute_shares(
            compute_pattern_time_totals(empty_dataframe(self.spark, PHASE_SCHEMA))
        )


class TopJobs(StreamJob):
    """Track the top `k` jobs by access time. Each micro-batch contains only the updated totals.

    Totals can decrease as well as increase, so `reserve` extra jobs are retained below the top `k`. All totals
    are rescanned only when fewer than `k` candidates still meet the previous ranking's cutoff.
    """

    reads = ("duration", "patterns", "jobs")
    output_mode = "update"

    def __init__(
        self, spark: SparkSession, folder: str, k: int = 10, reserve: int = 100
    ):
        super().__init__(spark, folder)
        self.k = k
        self.reserve = reserve
        self.totals = KeyedTable(
            spark,
            f"{folder}/totals",
            "job_id bigint, total_duration bigint",
            ["job_id"],
        )
        self.leaders = VersionedTable(
            spark, f"{folder}/leaders", "rank int, job_id bigint, total_duration bigint"
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return compute_job_totals(stream_df)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        updates_df = materialize(batch_df)
        self.totals.apply(batch_id, updates_df)
        candidates_df = self._known_to_lead(
            self.leaders.latest(before=batch_id), updates_df
        )
        if candidates_df.limit(self.k).count() < self.k:
            candidates_df = self.totals.read(before=batch_id + 1)
        self.leaders.write(batch_id, get_top_jobs(candidates_df, self.k + self.reserve))

    def result(self) -> DataFrame:
        """Return the current top `k` jobs."""
        return self.leaders.latest().filter(col("rank") <= self.k)

    @staticmethod
    def _known_to_lead(ranking_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        """Return the jobs at or above the previous ranking's cutoff. Jobs absent from both inputs cannot qualify."""
        cutoff_row = ranking_df.orderBy(desc("rank")).first()
        if cutoff_row is None:
            return updates_df
        matched_df = updates_df.join(broadcast(ranking_df), "job_id", "semi")
        current_df = (
            ranking_df.drop("rank")
            .join(matched_df, "job_id", "anti")
            .unionByName(updates_df)
        )
        total = col("total_duration")
        cutoff = cutoff_row.total_duration
        return current_df.filter(
            (total > cutoff)
            | ((total == cutoff) & (col("job_id") <= cutoff_row.job_id))
        )


class HourlyActivity(StreamJob):
    """Aggregate active and idle phases by start hour. Late phases update their hour; duplicates are ignored."""

    reads = (*PHASE_KEY, "duration", "patterns")

    def __init__(
        self, spark: SparkSession, folder: str, days_per_part: int = DAYS_PER_PARTITION
    ):
        super().__init__(spark, folder)
        dedup_schema = "start_us bigint, end_us bigint, duration bigint, state string"
        metrics_schema = "n_phases bigint, total_duration bigint, max_duration bigint"
        self.seen = PartitionedTable(
            spark, f"{folder}/seen", dedup_schema, "start_us", days_per_part
        )
        self.hours = VersionedTable(
            spark,
            f"{folder}/hours",
            f"hour_start_us bigint, state string, {metrics_schema}",
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter("duration IS NOT NULL").select(
            *PHASE_KEY, "duration", phase.state()
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        inserted_df = insert_new_keys(
            self.seen, batch_id, batch_df, batch_df.columns
        ).select(
            period_start("start_us", HOUR).alias("hour_start_us"),
            "state",
            expr("1L AS n_phases"),
            expr("duration AS total_duration"),
            expr("duration AS max_duration"),
        )
        merge_aggregates(
            self.hours,
            batch_id,
            inserted_df,
            {"n_phases": "sum", "total_duration": "sum", "max_duration": "max"},
        )

    def result(self) -> DataFrame:
        """Return the current hourly aggregates."""
        return self.hours.latest()


class FeedDelay(StreamJob):
    """Aggregate change feed latency (phase end to arrival) by phase end date, to show when a day is complete."""

    reads = ("change_id", "received_at", "end_us")

    def __init__(
        self, spark: SparkSession, folder: str, days_per_part: int = DAYS_PER_PARTITION
    ):
        super().__init__(spark, folder)
        metrics_schema = "n_changes bigint, n_over_hour bigint, n_over_day bigint, max_delay_us bigint"
        dedup_schema = "change_id bigint, end_us bigint"
        self.seen = PartitionedTable(
            spark, f"{folder}/seen", dedup_schema, "end_us", days_per_part
        )
        self.days = VersionedTable(
            spark, f"{folder}/days", f"day date, {metrics_schema}"
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.selectExpr(
            "change_id", "end_us", "unix_micros(received_at) - end_us AS delay"
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        inserted_df = insert_new_keys(
            self.seen, batch_id, batch_df, ["change_id"]
        ).select(
            utc_day("end_us").alias("day"),
            expr("1L AS n_changes"),
            expr(f"if(delay > {HOUR}, 1L, 0L) AS n_over_hour"),
            expr(f"if(delay > {DAY}, 1L, 0L) AS n_over_day"),
            expr("delay AS max_delay_us"),
        )
        aggregations = {
            "n_changes": "sum",
            "n_over_hour": "sum",
            "n_over_day": "sum",
            "max_delay_us": "max",
        }
        merge_aggregates(self.days, batch_id, inserted_df, aggregations)

    def result(self) -> DataFrame:
        """Return the current daily aggregates."""
        return self.days.latest()


def _compute_shares(totals_df: DataFrame) -> DataFrame:
    share = phase.percent("alone_duration + concurrent_duration", "active_duration")
    return unpivot_pattern_times(totals_df).withColumn("pct_total", share)
