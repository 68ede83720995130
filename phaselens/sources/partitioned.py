"""Versioned tables whose update cost scales with the size of the update, not the size of the table.

Rows are split into numbered partitions, and an update reads and writes only those it affects. The rows one version
adds to one partition form a *segment*. A new segment is compacted with its partition's latest ones unless they are
much larger, which keeps the segment count logarithmic. Each version is committed with a manifest of the live segments.
"""

from collections.abc import Collection, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit
from pyspark.sql.types import StructType

from phaselens.functions.instants import DAY, period_index
from phaselens.operators.ranking import latest_per_key
from phaselens.operators.staging import materialize
from phaselens.sources import folders
from phaselens.sources.versioned import Versions

DAYS_PER_PARTITION = 14


class PartitionStats(NamedTuple):
    """The row count and the minimum and maximum timestamp of a partition."""

    n_rows: int
    first: int
    last: int


class PartitionedTable(Versions):
    """A table with one partition per `days_per_part` days of the `instant` column, or a single partition by default.

    Neither setting may change after the first write. Partition count depends on the time range, not the data volume.
    """

    marker = "_manifest.json"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        instant: str = "0L",
        days_per_part: int = DAYS_PER_PARTITION,
    ):
        super().__init__(spark, folder, schema)
        self.part = period_index(instant, days_per_part * DAY).alias("part")
        self._instant = expr(instant)
        self._part_us = days_per_part * DAY

    def is_in(self, partitions: Collection[int]) -> Column:
        """Return a predicate for rows in the given partitions that can be pushed down to a Parquet scan."""
        return _any_of(
            [
                self._instant.between(
                    part * self._part_us, (part + 1) * self._part_us - 1
                )
                for part in partitions
            ]
        )

    def extents(self, df: DataFrame) -> dict[int, PartitionStats]:
        """Compute per-partition statistics for the rows in `df`."""
        stats_df = df.groupBy(self.part).agg(
            count("*"), F.min(self._instant), F.max(self._instant)
        )
        return {part: PartitionStats(*values) for part, *values in stats_df.collect()}

    def read(
        self, partitions: Collection[int] | None = None, before: int | None = None
    ) -> DataFrame:
        """Read the given partitions (all by default) as of the latest version, or the one preceding `before`."""
        segments = self._segments(before)
        return self._read_segments(
            segments
            if partitions is None
            else {part: segments.get(part, []) for part in partitions}
        )

    def read_within(
        self, stats: Mapping[int, PartitionStats], before: int | None = None
    ) -> DataFrame:
        """Read the timestamp range given for each partition, which lets Parquet skip the rest of the partition."""
        range_filters = [
            self._instant.between(min_us, max_us)
            for _, min_us, max_us in stats.values()
        ]
        return self.read(stats, before).filter(_any_of(range_filters))

    def note(self) -> dict:
        """Return the commit metadata of the latest version."""
        return self._manifest(None)["note"]

    def replace(
        self,
        version: int,
        df: DataFrame,
        partitions: Collection[int] | None,
        metadata: dict | None = None,
    ) -> None:
        """Overwrite the given partitions, or the whole table, with `df`. The new segments are never compacted."""
        retained = {
            part: entries
            for part, entries in self._segments(version).items()
            if partitions is not None and part not in partitions
        }
        self._write(version, df, retained, {}, metadata)

    def extend(
        self,
        version: int,
        df: DataFrame,
        stats: Mapping[int, PartitionStats],
        metadata: dict | None = None,
    ) -> None:
        """Append rows, which must fall within the partition ranges in `stats`."""
        segments = self._segments(version)
        to_compact = {}
        row_counts = {}
        for part, (n_rows, _, _) in stats.items():
            entries, to_compact[part] = segments.get(part, []), []
            while (
                entries
                and entries[-1]["rows"] is not None
                and entries[-1]["rows"] <= 2 * n_rows
            ):
                n_rows += entries[-1]["rows"]
                to_compact[part].append(entries.pop())
            row_counts[part] = n_rows
        if any(to_compact.values()):
            df = self._compacted(
                df.select(self.schema.names).union(self._read_segments(to_compact))
            )
        range_cols = [self._instant, *self.schema.names[:2]]
        self._write(
            version, df.repartitionByRange(*range_cols), segments, row_counts, metadata
        )

    def _compacted(self, df: DataFrame) -> DataFrame:
        return df

    def _manifest(self, before: int | None) -> dict:
        before = self.next_version() if before is None else before
        if not before:
            return {"segments": {}, "note": {}}
        return folders.read_json(self.spark, f"{self.path(before - 1)}/{self.marker}")

    def _segments(self, before: int | None) -> dict[int, list[dict]]:
        return {
            int(part): entries
            for part, entries in self._manifest(before)["segments"].items()
        }

    def _read_segments(self, segments: Mapping[int, list[dict]]) -> DataFrame:
        paths = [
            f"{self.path(entry['version'])}/part={part}"
            for part, entries in segments.items()
            for entry in entries
        ]
        return self._read_folders(paths)

    def _write(
        self,
        version: int,
        df: DataFrame,
        segments: dict,
        row_counts: Mapping[int, int],
        metadata: dict | None,
    ) -> None:
        folder = self.path(version)
        if folders.prepare_for_write(self.spark, folder, self.marker):
            df.select(*self.schema.names, self.part).write.partitionBy("part").parquet(
                folder
            )
            for path in folders.matching(self.spark, folder, "part=*"):
                part = int(path.rpartition("=")[2])
                segments.setdefault(part, []).append(
                    {"version": version, "rows": row_counts.get(part)}
                )
            folders.write_json(
                self.spark,
                f"{folder}/{self.marker}",
                {"segments": segments, "note": metadata or {}},
            )


class KeyedTable(PartitionedTable):
    """A table with one row per key, stored as upserts and tombstones (rows flagged `deleted`).

    The row with the highest `sequence` is the current one for its key. Tombstones are retained so that an older,
    late-arriving row cannot restore a deleted key. `instant` must be one of the keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        keys: Sequence[str],
        sequence: str = "written_in",
        instant: str = "0L",
        days_per_part: int = DAYS_PER_PARTITION,
    ):
        storage_schema = f"{schema if isinstance(schema, str) else schema.toDDL()}, deleted boolean, written_in bigint"
        super().__init__(spark, folder, storage_schema, instant, days_per_part)
        self.keys = keys
        self.sequence = sequence

    def apply(
        self, version: int, changes: DataFrame, metadata: dict | None = None
    ) -> None:
        """Idempotently upsert rows and delete those flagged `deleted`. Expects at most one change per key."""
        deleted = col("deleted") if "deleted" in changes.columns else lit(False)
        changes = materialize(
            changes.withColumns(
                {"deleted": deleted, "written_in": lit(version).cast("bigint")}
            )
        )
        self.extend(version, changes, self.extents(changes), metadata)

    def read(
        self, partitions: Collection[int] | None = None, before: int | None = None
    ) -> DataFrame:
        return (
            self._compacted(super().read(partitions, before))
            .filter("NOT deleted")
            .drop("deleted", "written_in")
        )

    def _compacted(self, df: DataFrame) -> DataFrame:
        return latest_per_key(df, self.keys, self.sequence).select(self.schema.names)


def insert_new_keys(
    table: PartitionedTable, version: int, df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Insert and return rows whose keys are in no earlier version of `table`. Rows sharing a key must be identical."""
    stats = table.extents(df)
    new_rows = materialize(
        df.distinct().join(table.read_within(stats, before=version), list(keys), "anti")
    )
    table.extend(version, new_rows, stats)
    return new_rows


def _any_of(conditions: Sequence[Column]) -> Column:
    """Combine the conditions with OR, using a balanced tree to keep the expression shallow."""
    if not conditions:
        return lit(False)
    middle = len(conditions) // 2
    return (
        _any_of(conditions[:middle]) | _any_of(conditions[middle:])
        if middle
        else conditions[0]
    )
