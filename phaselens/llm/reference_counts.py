"""Exact reference counts that support increments and decrements without a full rewrite.

Each delta is stored as a *segment* of signed counts, and a key's count is its sum over all segments. A new segment
is compacted with the most recent ones unless they are much larger, so both the number of segments and the number
of times a row is rewritten grow logarithmically.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phaselens.llm.corpus import spill_to_storage
from phaselens.operators.joins import lookup_join
from phaselens.sources import folders
from phaselens.sources.versioned import empty_dataframe


class Segment(NamedTuple):
    """Materialized rows, at most one per key. `folder` and `name` give the location of a saved segment."""

    rows: DataFrame
    n_rows: int
    folder: str | None = None
    name: str | None = None

    @classmethod
    def of(cls, df: DataFrame) -> Self:
        """Materialize a DataFrame as a segment."""
        df = spill_to_storage(df)
        return cls(df, df.count())


@dataclass(frozen=True)
class ReferenceCounts:
    """A reference count `n` per key, where the key is all other columns of `schema`."""

    spark: SparkSession
    schema: str
    segments: tuple[Segment, ...] = ()

    def plus(self, delta: Segment) -> Self:
        """Return the counts with `delta` applied, compacting recent segments as needed."""
        older, to_merge = list(self.segments), [delta]
        while older and older[-1].n_rows <= 2 * sum(
            segment.n_rows for segment in to_merge
        ):
            to_merge.append(older.pop())
        compacted = (
            delta
            if len(to_merge) == 1
            else Segment.of(sum_counts(self._united(to_merge)))
        )
        return replace(
            self, segments=(*older, compacted) if compacted.n_rows else tuple(older)
        )

    def totals(
        self, key_filter: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Return the referenced keys and their counts. `key_filter` is applied before the shuffle."""
        if not self.segments:
            return empty_dataframe(self.spark, self.schema)
        filtered_df = key_filter(self._united(self.segments))
        return filtered_df if len(self.segments) == 1 else sum_counts(filtered_df)

    def among(self, lookup: Segment, join_keys: Sequence[str]) -> DataFrame:
        """Return the `totals` for keys that match a row of `lookup` on `join_keys`."""
        return self.totals(
            lambda df: lookup_join(
                df,
                lookup.rows.select(*join_keys),
                join_keys,
                "left_semi",
                lookup.n_rows,
            )
        )

    def save(self, folder: str, prefix: str) -> dict[str, int]:
        """Write segments not yet in `folder` under a new prefix. Return all segment names with their row counts."""
        manifest = {}
        for index, segment in enumerate(self.segments):
            if segment.folder != folder:
                segment = segment._replace(name=f"{prefix}-{index}")
                segment.rows.write.parquet(f"{folder}/{segment.name}")
            manifest[segment.name] = segment.n_rows
        return manifest

    @classmethod
    def load(
        cls, spark: SparkSession, schema: str, folder: str, manifest: dict[str, int]
    ) -> Self:
        """Load the counts from a manifest returned by `save`."""
        segments = (
            Segment(
                spark.read.schema(schema).parquet(folders.escaped(f"{folder}/{name}")),
                n_rows,
                folder,
                name,
            )
            for name, n_rows in manifest.items()
        )
        return cls(spark, schema, tuple(segments))

    @staticmethod
    def _united(segments: Sequence[Segment]) -> DataFrame:
        return reduce(DataFrame.unionByName, (segment.rows for segment in segments))


def sum_counts(df: DataFrame) -> DataFrame:
    """Sum `n` grouped by all other columns, dropping groups that sum to zero."""
    return df.groupBy(df.drop("n").columns).agg(F.sum("n").alias("n")).filter("n != 0")
