"""Publishing of a consolidated trace for the whole period from the stored table, raw text and change feed."""

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    get,
    lit,
    struct,
    when,
)

from phaselens.functions import phase
from phaselens.functions.checksum import build_checksum_term_sql
from phaselens.functions.instants import utc_day
from phaselens.maintenance.feed import DELETE, has_known_op, unknown_op_changes
from phaselens.maintenance.loading import TraceStore
from phaselens.operators.staging import staged_table
from phaselens.schema import ORIGIN_SCHEMA, PHASE_SCHEMA, PHASE_KEY
from phaselens.sources import folders
from phaselens.sources.versioned import Versions

SOURCES = ("feed", "text", "store")
"""Phase sources, from highest to lowest precedence."""

_NON_KEY_COLUMNS = [name for name in PHASE_SCHEMA.names if name not in PHASE_KEY]


class ReconciliationError(RuntimeError):
    """The written trace does not match its daily reconciliation report or checksum, so it was not published."""


class FullTrace(Versions):
    """Versioned trace snapshots, each with `phases` by day, a reconciliation report (`account`) and a `quarantine`."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(
            spark, folder, f"{PHASE_SCHEMA.toDDL()}, source string, day date"
        )

    def publish(
        self, phases: DataFrame, lines: DataFrame, feed: DataFrame
    ) -> DataFrame:
        """Build, validate and publish a snapshot from these inputs alone, and return its daily reconciliation report.

        Precedence per key is the latest change, then the first line by file name and line number, then the longest
        stored phase, active before idle. Readers see the previous snapshot until the new one is published.
        """
        snapshot_path = self.path(self.next_version())
        folders.prepare_for_write(self.spark, snapshot_path)
        text_store = TraceStore(
            self.spark, folders.create_scratch_folder(self.spark, "text")
        )
        text_store.load(lines)
        text_store.quarantine.read().write.parquet(f"{snapshot_path}/quarantine/lines")
        rejected_changes = (
            unknown_op_changes(feed).distinct().withColumn("reason", lit("unknown_op"))
        )
        rejected_changes.write.parquet(f"{snapshot_path}/quarantine/changes")

        report, checksum = self._write(
            snapshot_path,
            _resolve_conflicts(
                phases, text_store.phases.read(), feed.filter(has_known_op())
            ),
        )
        self._check(snapshot_path, report, checksum)
        folders.write_json(self.spark, f"{snapshot_path}/{self.marker}", {})
        return report

    def read(self, day: date | None = None) -> DataFrame:
        """Return the published phases with their `source`. If `day` is given, only that partition is read."""
        next_version = self.next_version()
        phases = self._read_folders(
            [f"{self.path(next_version - 1)}/phases"] if next_version else []
        )
        return phases if day is None else phases.filter(col("day") == day)

    def _write(self, snapshot_path: str, winners: DataFrame) -> tuple[DataFrame, int]:
        """Write a snapshot's phases and reconciliation report. Return the report and the phases' expected checksum.

        `winners` is staged in its final layout, so the phases only need to be moved into place. Because the
        report is aggregated from those same files, the checksum is computed on the rows before they are written.
        """
        observation = Observation()
        is_published = ~col("deleted")
        # Rebalancing produces few files per day while still splitting days that are too large for one task.
        by_day = winners.hint("rebalance", "day").observe(
            observation, _checksum(is_published)
        )
        # Deleted rows are only counted, so they don't need to be partitioned by day.
        by_day = by_day.withColumn("day", when(is_published, col("day")))
        with folders.draft_folder(self.spark, snapshot_path) as staging_path:
            report = _account(
                staged_table(by_day, ["deleted", "day"], staging_path).withColumn(
                    "day", utc_day("start_us")
                )
            )
            report.write.parquet(f"{snapshot_path}/account")
            folders.write_json(
                self.spark, f"{staging_path}/deleted=false/{self.marker}", {}
            )
            folders.move(
                self.spark, f"{staging_path}/deleted=false", f"{snapshot_path}/phases"
            )
        stored_report = self.spark.read.schema(report.schema).parquet(
            folders.escaped(f"{snapshot_path}/account")
        )
        return stored_report, observation.get["checksum"]

    def _check(self, snapshot_path: str, report: DataFrame, checksum: int) -> None:
        """Read back a snapshot's phases, and raise unless they match the daily report and the checksum."""
        phases = self._read_folders([f"{snapshot_path}/phases"])
        all_rows = lit(True)
        actual = phases.groupBy("day").agg(
            *_published_metrics(all_rows), _checksum(all_rows)
        )
        compared_columns = actual.drop("checksum").columns
        expected = report.filter("n_candidates > n_deleted + n_superseded").select(
            *compared_columns, lit(0)
        )
        comparison = (
            actual.union(expected)
            .groupBy(compared_columns)
            .agg(expr("count(*) != 2 AS differs"), F.sum("checksum").alias("checksum"))
        )
        result = comparison.selectExpr(
            "any(differs) AS differs",
            "min(if(differs, day, null)) AS day",
            "coalesce(sum(checksum), 0) AS checksum",
        ).first()
        if result.differs:
            raise ReconciliationError(
                f"{snapshot_path}: the phases of {result.day} differ from their account"
            )
        if result.checksum != checksum:
            raise ReconciliationError(
                f"{snapshot_path}: phases were lost or changed while they were written"
            )


def _resolve_conflicts(
    phases: DataFrame, lines: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return the highest-precedence row per key, with its `source`, `day`, `deleted` flag and `n_candidates`."""
    # Each source has its own ranking columns. The smallest value wins, and bitwise NOT (~) reverses the sort order.
    source_dfs = (
        changes.selectExpr(
            *PHASE_SCHEMA.names,
            "0 AS trust",
            "~change_id AS age",
            f"op = '{DELETE}' AS deleted",
        ),
        lines.selectExpr("*", "1 AS trust"),
        phases.selectExpr(
            *PHASE_SCHEMA.names,
            "2 AS trust",
            "duration IS NULL AS untimed",
            "~duration AS brevity",
        ),
    )
    candidates = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), source_dfs
    )
    sort_columns = (
        "trust",
        "age",
        *ORIGIN_SCHEMA.names,
        "untimed",
        "brevity",
        phase.is_idle(),
    )
    resolved = candidates.groupBy(*PHASE_KEY).agg(
        F.min(struct(*sort_columns, *_NON_KEY_COLUMNS, "deleted")).alias("best"),
        count("*").alias("n_candidates"),
    )
    return resolved.select(
        *PHASE_KEY,
        *(f"best.{name}" for name in _NON_KEY_COLUMNS),
        get(lit(list(SOURCES)), "best.trust").alias("source"),
        utc_day("start_us").alias("day"),
        expr("best.deleted IS TRUE AS deleted"),
        "n_candidates",
    )


def _account(winners: DataFrame) -> DataFrame:
    *counts, active_duration, idle_duration = _published_metrics(~col("deleted"))
    return winners.groupBy("day").agg(
        expr("sum(n_candidates) AS n_candidates"),
        *counts,
        expr("count_if(deleted) AS n_deleted"),
        expr("sum(n_candidates - 1) AS n_superseded"),
        active_duration,
        idle_duration,
    )


def _published_metrics(is_published: Column) -> list[Column]:
    counts = [
        count_if(is_published & (col("source") == source)).alias(f"n_from_{source}")
        for source in SOURCES
    ]
    durations = {
        state: when(is_published & (phase.state() == state), col("duration"))
        for state in phase.STATES
    }
    return counts + [
        coalesce(F.sum(duration), lit(0)).alias(f"{state}_duration")
        for state, duration in durations.items()
    ]


def _checksum(is_published: Column) -> Column:
    """Return a checksum of the published phases over the columns that the reconciliation report depends on."""
    term = expr(build_checksum_term_sql("day", "source", "duration", "patterns"))
    return coalesce(F.sum(when(is_published, term)), lit(0)).alias("checksum")
