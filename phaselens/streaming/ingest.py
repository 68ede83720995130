"""Streaming ingestion of trace text and the change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from phaselens.functions import phase
from phaselens.maintenance import feed
from phaselens.maintenance.loading import TraceStore
from phaselens.schema import CHANGE_SCHEMA, PHASE_SCHEMA, PHASE_KEY, TRACE_LINE_SCHEMA
from phaselens.sources import trace_text
from phaselens.sources.partitioned import KeyedTable, PartitionedTable, insert_new_keys
from phaselens.streaming.job import StreamJob


class TraceIngest(StreamJob):
    """Appends each incoming line to the phases table or the quarantine table of a `TraceStore`."""

    reads = TRACE_LINE_SCHEMA.names

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.store = TraceStore(spark, folder)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.store.write(batch_id, batch_df)

    def result(self) -> DataFrame:
        """Return the phase counts, total duration and rejected line count for each trace file."""
        stored = self.store.phases.read().select(
            "file_name", "duration", phase.is_idle().alias("idle")
        )
        rejected = self.store.quarantine.read().select("file_name", "reason")
        return (
            stored.unionByName(rejected, allowMissingColumns=True)
            .groupBy("file_name")
            .agg(
                expr("count(idle) AS n_phases"),
                expr("count_if(idle) AS n_idle"),
                expr("coalesce(sum(duration), 0) AS total_duration"),
                expr("count(reason) AS n_rejected"),
            )
        )


class TraceFileIngest(TraceIngest):
    """`TraceIngest` for raw trace files. Each micro-batch contains whole files, so their lines can be numbered."""

    reads = ("file_name", "block", "line")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        super().write_batch(trace_text.number_lines(batch_df), batch_id)


class FeedUpsert(StreamJob):
    """Applies the feed's upserts and deletes to a phases table, and quarantines unknown operations without duplicates.

    The table is sequenced by `change_id` and retains tombstones, so changes may arrive in any order.
    """

    reads = CHANGE_SCHEMA.names

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = StructType([CHANGE_SCHEMA["change_id"], *PHASE_SCHEMA])
        self.phases = KeyedTable(
            spark, f"{folder}/phases", schema, PHASE_KEY, sequence="change_id"
        )
        self.set_aside = PartitionedTable(spark, f"{folder}/set_aside", CHANGE_SCHEMA)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        insert_new_keys(
            self.set_aside, batch_id, feed.unknown_op_changes(batch_df), ["change_id"]
        )
        self.phases.apply(
            batch_id,
            feed.latest_changes(batch_df).withColumn(
                "deleted", col("op") == feed.DELETE
            ),
        )

    def result(self) -> DataFrame:
        """Return the latest version of every non-deleted phase, with the `change_id` that produced it."""
        return self.phases.read()
