"""Evaluate multiple saved pattern searches against phases in a single pass."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    count,
    explode,
    expr,
    sort_array,
)

from phaselens.functions import phase
from phaselens.operators.joins import lookup_join
from phaselens.operators.staging import materialize_with_metrics


class SavedSearches:
    """Searches that each match phases containing all of their `targets`. Searches without targets are dropped.

    Each search uses one of its targets as its join key (`anchor`). A phase is only compared with the
    searches keyed by one of its own patterns, which makes matching an equi-join.
    """

    def __init__(self, pattern_searches: DataFrame):
        normalized_searches = pattern_searches.select(
            "search_id", phase.sorted_distinct("targets").alias("targets")
        )
        keyed_searches = normalized_searches.filter("size(targets) > 0").select(
            "*",
            array_max("targets").alias("anchor"),
            expr(f"{_build_fingerprint_sql('targets')} AS wanted"),
        )
        self.searches, self.n_searches = materialize_with_metrics(
            keyed_searches, "count(*)"
        )

    def matches(self, df: DataFrame) -> DataFrame:
        """Return each input row once per search that its `patterns` match, with the `search_id`."""
        probes = df.selectExpr("*", f"{_build_fingerprint_sql('patterns')} AS present")
        probes = probes.withColumn("anchor", explode(array_distinct("patterns")))
        candidates = lookup_join(
            probes, self.searches, ["anchor"], table_rows=self.n_searches
        )
        matched = candidates.filter(
            "wanted & present = wanted AND size(array_except(targets, patterns)) = 0"
        )
        return matched.select("search_id", *df.columns)

    def totals(self, phases: DataFrame) -> DataFrame:
        """Return the count and total duration of matching phases per search, along with the overall phase count."""
        pattern_totals = phases.groupBy(sort_array("patterns").alias("patterns")).agg(
            count("*").alias("n"), F.sum("duration").alias("duration")
        )
        matched = self.matches(pattern_totals).select("search_id", "n", "duration")
        return (
            matched.unionByName(
                self.searches.select("search_id"), allowMissingColumns=True
            )
            .groupBy("search_id")
            .agg(
                expr("coalesce(sum(n), 0) AS n_matches"),
                expr("coalesce(sum(duration), 0) AS matched_duration"),
            )
            .withColumn("n_total", phases.selectExpr("count(*)").scalar())
        )


def _build_fingerprint_sql(ids_col: str) -> str:
    """Build SQL for a 64-bit fingerprint of arbitrary ids, used to prune most candidates before comparing arrays."""
    return (
        f"aggregate({ids_col}, 0L, (bits, id) -> bits | coalesce(shiftleft(1L, id), 0))"
    )
