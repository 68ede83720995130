"""Base class and helpers for streaming jobs: output folder, checkpointing and idempotent writes."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from phaselens.operators.running import Aggregations, aggregate_columns
from phaselens.operators.staging import materialize
from phaselens.sources.versioned import VersionedTable


class StreamJob(ABC):
    """A streaming job that stores its tables and its checkpoint in one folder.

    On restart, Spark replays the uncommitted micro-batch with the same batch id. Every job uses
    that id as the table version it writes and reads only earlier versions, so each input row takes
    effect exactly once.
    """

    reads: Sequence[str]
    """The input columns that the job needs."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Transform the streaming DataFrame before it reaches `foreachBatch`."""
        return stream

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the tables with one micro-batch of the prepared stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output that the job has published so far."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query. It stops once caught up, unless given a trigger `interval` like '1 minute'."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.prepare(stream.select(*self.reads))
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(self.write_batch)
            .start()
        )


def publish_state(table: VersionedTable, batch_id: int, df: DataFrame) -> None:
    """Publish a small result of a stateful aggregation.

    Spark commits a micro-batch's state only when the batch is evaluated, so `df` is materialized even if
    an earlier attempt already wrote this version.
    """
    table.write(batch_id, materialize(df))


def merge_aggregates(
    table: VersionedTable, batch_id: int, df: DataFrame, aggs: Aggregations
) -> None:
    """Publish a new version of a small summary table by merging `df` into the previous version's aggregates."""
    keys = [name for name in table.schema.names if name not in aggs]
    table.write(
        batch_id,
        table.latest(before=batch_id)
        .unionByName(df)
        .groupBy(*keys)
        .agg(*aggregate_columns(aggs)),
    )
