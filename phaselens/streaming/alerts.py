"""Alerts for saved searches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from phaselens.analysis.search import SavedSearches
from phaselens.functions.instants import SECOND
from phaselens.schema import PHASE_KEY
from phaselens.sources.partitioned import (
    DAYS_PER_PARTITION,
    PartitionedTable,
    insert_new_keys,
)
from phaselens.streaming.job import StreamJob


class PatternWatch(StreamJob):
    """Emits one alert per phase and search when a phase of at least `min_duration` has all the search's patterns."""

    reads = (*PHASE_KEY, "duration", "patterns")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        pattern_searches: DataFrame,
        min_duration: int = SECOND,
        days_per_part: int = DAYS_PER_PARTITION,
    ):
        super().__init__(spark, folder)
        self.searches = SavedSearches(pattern_searches)
        self.min_duration = min_duration
        schema = "search_id bigint, start_us bigint, end_us bigint"
        self.alerts = PartitionedTable(
            spark, f"{folder}/alerts", schema, "start_us", days_per_part
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.filter(col("duration") >= self.min_duration)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        matches = self.searches.matches(batch_df).select("search_id", *PHASE_KEY)
        insert_new_keys(self.alerts, batch_id, matches, [*PHASE_KEY, "search_id"])

    def result(self) -> DataFrame:
        """Return all alerts emitted so far."""
        return self.alerts.read()
