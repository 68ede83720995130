"""Change feed processing for late-arriving phases, corrections and deletes.

For each (start_us, end_us) the change with the highest `change_id` wins, so out-of-order and
duplicate deliveries do not affect the result. That change removes all stored rows with its key,
and an upsert then inserts the new row.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, isnull

from phaselens.analysis.jobs import compute_job_totals
from phaselens.functions.checksum import build_checksum_term_sql
from phaselens.operators.joins import lookup_join
from phaselens.operators.ranking import latest_per_key
from phaselens.operators.staging import materialize, materialize_with_metrics
from phaselens.schema import CHANGE_SCHEMA, PHASE_SCHEMA, PHASE_KEY
from phaselens.sources.partitioned import (
    DAYS_PER_PARTITION,
    KeyedTable,
    PartitionedTable,
    insert_new_keys,
)

UPSERT, DELETE = "upsert", "delete"


def has_known_op() -> Column:
    """Return a predicate that is true when `op` exactly matches `UPSERT` or `DELETE`."""
    return expr(f"(op IN ('{UPSERT}', '{DELETE}')) IS TRUE")


def latest_changes(feed: DataFrame) -> DataFrame:
    """Return the latest change with a known operation for each key in the feed."""
    return latest_per_key(feed.filter(has_known_op()), PHASE_KEY, "change_id")


def unknown_op_changes(feed: DataFrame) -> DataFrame:
    """Return the changes that can't be applied because their operation is unknown."""
    return feed.filter(~has_known_op())


def apply_feed(phases: DataFrame, feed: DataFrame) -> DataFrame:
    """Apply the feed to the trace. Rows with unaffected keys are preserved, including duplicates."""
    return _drop_deleted(_merge_changes(phases, feed))


class MergedTrace:
    """A folder with the corrected trace, in partitions of `days_per_part` days, and the quarantined changes.

    A merge rewrites only the partitions affected by its feed or by changes to the source trace. The latest change
    per key, including tombstones, is stored with its `change_id`, so it is preserved when the source trace changes
    and stale changes in later feeds are ignored.
    """

    def __init__(
        self, spark: SparkSession, folder: str, days_per_part: int = DAYS_PER_PARTITION
    ):
        self.rows = PartitionedTable(
            spark, f"{folder}/phases", CHANGE_SCHEMA, "start_us", days_per_part
        )
        self.set_aside = PartitionedTable(spark, f"{folder}/set_aside", CHANGE_SCHEMA)

    def merge(self, phases: DataFrame | None, feed: DataFrame) -> None:
        """Update the stored trace to `phases` with this feed and all earlier ones applied.

        Pass None if `phases` is unchanged since the last merge, to avoid scanning it. Readers see the
        previous version until all new partitions are complete, so an interrupted merge is safe to retry.
        """
        insert_new_keys(
            self.set_aside,
            self.set_aside.next_version(),
            unknown_op_changes(feed),
            ["change_id"],
        )
        stored_checksums = self.rows.note()
        checksums = (
            stored_checksums
            if phases is None
            else _partition_checksums(phases, self.rows.part)
        )
        changed_partitions = {
            int(key)
            for key in checksums | stored_checksums
            if checksums.get(key) != stored_checksums.get(key)
        }
        partitions = changed_partitions | set(self.rows.extents(feed))
        stored = self.rows.read(partitions)
        phases = (
            stored.filter("op IS NULL")
            if phases is None
            else phases.filter(self.rows.is_in(partitions))
        )
        merged = _merge_changes(
            phases, feed.unionByName(stored.filter("op IS NOT NULL"))
        )
        self.rows.replace(self.rows.next_version(), merged, partitions, checksums)

    def read(self) -> DataFrame:
        """Return the trace as of the last completed merge."""
        return _drop_deleted(self.rows.read())


class JobTotals:
    """A stored table of access time per job, updated incrementally from the change feed.

    Changes go to a write-ahead log first, and the totals record the log offset they include. Feeds can
    therefore be replayed or overlap earlier ones, and an interrupted refresh is completed by the next.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.totals = KeyedTable(
            spark,
            f"{folder}/totals",
            "job_id bigint, total_duration bigint",
            ["job_id"],
        )
        self.log = KeyedTable(
            spark, f"{folder}/log", CHANGE_SCHEMA, PHASE_KEY, sequence="change_id"
        )

    def refresh(self, phases: DataFrame, feed: DataFrame) -> DataFrame:
        """Apply the feed and return `old_total`, `new_total` and `delta` for each job whose total changed.

        The old totals reflect `phases` with all earlier feeds applied, whether or not those were already
        merged into it. They are fully recomputed only if `phases` has changed since the last call.
        """
        stored_metadata = self.totals.note()
        metadata = {
            "trace": _partition_checksums(phases, self.totals.part),
            "logged": stored_metadata.get("logged", 0),
        }
        applied = self.log.read(before=metadata["logged"])
        if metadata != stored_metadata:
            self._restart_from(
                compute_job_totals(
                    apply_feed(phases, applied) if metadata["logged"] else phases
                ),
                metadata,
            )

        version = self.log.next_version()
        self.log.apply(version, latest_changes(feed))
        pending = materialize(self.log.read().join(applied, "change_id", "anti"))
        old_totals = self.totals.read().withColumnRenamed("total_duration", "old_total")
        changed = (
            _job_total_deltas(phases, applied, pending)
            .join(old_totals, "job_id", "left")
            .fillna(0, "old_total")
        )
        changed = materialize(
            changed.selectExpr(
                "job_id", "old_total", "old_total + delta AS new_total", "delta"
            )
        )
        upserts = changed.selectExpr("job_id", "new_total AS total_duration")
        self.totals.apply(
            self.totals.next_version(), upserts, metadata | {"logged": version + 1}
        )
        return changed

    def read(self) -> DataFrame:
        """Return the stored total for each job."""
        return self.totals.read()

    def _restart_from(self, totals: DataFrame, metadata: dict) -> None:
        joined = totals.join(
            self.totals.read().toDF("job_id", "stored"), "job_id", "full"
        )
        changes = joined.filter("total_duration IS DISTINCT FROM stored").withColumn(
            "deleted", isnull("total_duration")
        )
        self.totals.apply(self.totals.next_version(), changes, metadata)


def _partition_checksums(
    phases: DataFrame, partition_key: Column
) -> dict[str, list[int]]:
    """Return the row count and checksum of each partition."""
    aggregated = phases.groupBy(partition_key).agg(
        count("*"), expr(f"sum({build_checksum_term_sql(*PHASE_SCHEMA.names)})")
    )
    return {str(partition): metrics for partition, *metrics in aggregated.collect()}


def _merge_changes(phases: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the latest change per key, plus the unchanged phases with a null `op`."""
    changes, n_changes = materialize_with_metrics(latest_changes(feed), "count(*)")
    unchanged = lookup_join(
        phases, changes.select(*PHASE_KEY), PHASE_KEY, "anti", n_changes
    )
    # Range-partition by time to match the trace, so each task does not write a small file to every partition.
    repartitioned = changes.repartitionByRange(*PHASE_KEY)
    return unchanged.select(PHASE_SCHEMA.names).unionByName(
        repartitioned, allowMissingColumns=True
    )


def _drop_deleted(df: DataFrame) -> DataFrame:
    return df.filter(~col("op").eqNullSafe(DELETE)).select(PHASE_SCHEMA.names)


def _job_total_deltas(
    phases: DataFrame, applied: DataFrame, pending: DataFrame
) -> DataFrame:
    """Compute the delta to each job's total from the pending changes, given those already applied."""
    keys, n_keys = materialize_with_metrics(
        pending.select(*PHASE_KEY).distinct(), "count(*)"
    )
    affected_phases, prior_changes = (
        lookup_join(df, keys, PHASE_KEY, "semi", n_keys) for df in (phases, applied)
    )
    never_changed = lookup_join(
        affected_phases,
        prior_changes.select(*PHASE_KEY).distinct(),
        PHASE_KEY,
        "anti",
        n_keys,
    )
    before = never_changed.select(PHASE_SCHEMA.names).unionByName(
        _drop_deleted(latest_changes(prior_changes))
    )
    after = _drop_deleted(latest_changes(prior_changes.unionByName(pending)))
    signed = after.unionByName(before.withColumn("duration", -col("duration")))
    return (
        compute_job_totals(signed)
        .withColumnRenamed("total_duration", "delta")
        .filter("delta != 0")
    )
