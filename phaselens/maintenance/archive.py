"""Archival of old phases, with daily summaries that keep duration totals queryable."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr

from phaselens.functions import phase
from phaselens.functions.checksum import build_checksum_term_sql
from phaselens.functions.instants import utc_day
from phaselens.functions.pattern_set import is_known
from phaselens.schema import PHASE_SCHEMA
from phaselens.sources.partitioned import PartitionedTable
from phaselens.sources.versioned import VersionedTable


class TraceArchive:
    """A folder with the `live` phases, the `archive` of old ones, and the daily `summaries` of the archive.

    Each archival run writes one version of all three tables. The summaries are written last and
    commit the run; until then, readers see the previous version.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.live = PartitionedTable(spark, f"{folder}/live", PHASE_SCHEMA, "end_us")
        self.archive = VersionedTable(spark, f"{folder}/archive", PHASE_SCHEMA)
        self.summaries = VersionedTable(
            spark,
            f"{folder}/summaries",
            "day date, kind string, id bigint, time bigint",
        )

    def retire(self, cutoff_us: int, phases: DataFrame | None = None) -> None:
        """Archive the phases that end at or before `cutoff_us`, completing any interrupted run first.

        The first call ingests `phases`. Later calls may omit them, and raise `ValueError` if given a different trace.
        """
        metadata = self.live.note()
        if phases is None and not self.summaries.next_version():
            raise ValueError("the first retirement needs the phases")
        fingerprint = (
            metadata["trace"] if phases is None else _count_and_checksum(phases)
        )
        if fingerprint != metadata.get("trace", fingerprint):
            raise ValueError("this archive was made from a different trace")
        if self.live.next_version() > self.summaries.next_version():
            self._move(phases, metadata)
        if not metadata or cutoff_us > metadata["cutoff_us"]:
            self._move(phases, {"trace": fingerprint, "cutoff_us": cutoff_us})

    def live_phases(self) -> DataFrame:
        """Return the phases not yet included in the summaries."""
        return self.live.read(before=self.summaries.next_version())

    def totals(self) -> DataFrame:
        """Return the archived, live and total duration per `kind` and `id`, without scanning the archive."""
        archived = self.summaries.read().selectExpr(
            "kind", "id", "time AS archived", "0L AS live"
        )
        live = _aggregate_durations(self.live_phases()).selectExpr(
            "kind", "id", "0L AS archived", "time AS live"
        )
        return (
            archived.union(live)
            .groupBy("kind", "id")
            .agg(
                F.sum("archived").alias("archived_duration"),
                F.sum("live").alias("live_duration"),
            )
            .withColumn("total_duration", expr("archived_duration + live_duration"))
        )

    def _move(self, phases: DataFrame | None, metadata: dict) -> None:
        version = self.summaries.next_version()
        is_expired = col("end_us") <= metadata["cutoff_us"]
        partitions = None
        if version:
            partitions = self.live.extents(self.live_phases().filter(is_expired))
            phases = self.live.read(partitions, before=version)
        self.live.replace(version, phases.filter(~is_expired), partitions, metadata)
        self.archive.write(version, phases.filter(is_expired))
        self.summaries.write(
            version,
            _aggregate_durations(
                self.archive.latest(version + 1), utc_day("start_us").alias("day")
            ),
        )


def _count_and_checksum(phases: DataFrame) -> list[int]:
    return list(
        phases.selectExpr(
            "count(*)", f"sum({build_checksum_term_sql(*PHASE_SCHEMA.names)})"
        ).first()
    )


def _aggregate_durations(phases: DataFrame, *keys: Column) -> DataFrame:
    """Sum phase durations as `time` per state (idle or active), per job, and per pattern and mode."""
    with_duration = phases.filter("duration IS NOT NULL").select(
        "*", phase.state(), phase.mode()
    )
    dimensions_sql = """explode(map(
        state, array(0L),
        'job', if(state = 'active', jobs, null),
        'pattern_' || mode, if(state = 'active', array_distinct(patterns), null))) AS (kind, ids)"""
    exploded = with_duration.selectExpr(
        "start_us", "duration", dimensions_sql
    ).withColumn("id", explode("ids"))
    exploded = exploded.filter(expr("kind = 'job' AND id IS NOT NULL") | is_known("id"))
    return exploded.groupBy(*keys, "kind", "id").agg(F.sum("duration").alias("time"))
