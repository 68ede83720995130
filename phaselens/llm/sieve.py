"""Find duplicate text windows by filtering out the unique ones.

A *passage* is a span of a document whose windows are all still duplicate candidates. When a run of windows is found
to be unique, it is joined back to the one passage that contains it, and the passage is split around it. Duplicated
text produces no such rows, which avoids skewed joins on frequent strings. The passages that remain at the end are
removed from the documents.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, collect_set, count, lit, sort_array

from phaselens.llm.batches import explode_rows, map_rows
from phaselens.llm.corpus import KEY_COLUMNS, join_findings, spill_to_storage

PASSAGE_COLUMNS = [*KEY_COLUMNS, "origin"]
"""The key of a passage: its document key and its start offset in that document."""

RUN_COLUMNS = [*PASSAGE_COLUMNS, "first", "stop"]
"""A run of windows in a passage, with start offsets in the half-open range [`first`, `stop`)."""


def count_occurrences(
    runs: DataFrame, group_columns: Sequence[str], weight: Column | None = None
) -> DataFrame:
    """Count occurrences per group as `copies`. `RUN_COLUMNS` are only valid for groups that occur once."""
    total = count("*") if weight is None else F.sum(weight)
    return runs.groupBy(*group_columns).agg(
        total.alias("copies"), *(F.min(name).alias(name) for name in RUN_COLUMNS)
    )


@dataclass(frozen=True)
class DuplicateWindowFilter:
    """Filters passages by windows of `length` tokens: words split on ASCII whitespace if `by_words`, else bytes."""

    length: int
    by_words: bool

    def __post_init__(self) -> None:
        if self.length < 1:
            raise ValueError("a window cannot be empty")

    def whole(self, keyed_documents: DataFrame) -> DataFrame:
        """Convert each keyed document to a single passage."""
        return keyed_documents.select(*KEY_COLUMNS, lit(0).alias("origin"), "content")

    def strike(self, passages: DataFrame, unique_runs: DataFrame) -> DataFrame:
        """Exclude `unique_runs`, which must be disjoint, and return the remaining passages with their `size`."""
        bound_aggs = (
            sort_array(collect_list(name)).alias(name) for name in ("first", "stop")
        )
        # A passage's runs are spread across all tasks, so map-side aggregation would not reduce the shuffle.
        run_bounds = (
            unique_runs.select(RUN_COLUMNS)
            .repartition(*PASSAGE_COLUMNS)
            .groupBy(PASSAGE_COLUMNS)
            .agg(*bound_aggs)
        )
        joined = join_findings(passages, run_bounds, PASSAGE_COLUMNS).select(
            *PASSAGE_COLUMNS, "content", "first", "stop"
        )
        return spill_to_storage(
            explode_rows(
                joined,
                self._remainder,
                "origin int, size int, content binary",
                KEY_COLUMNS,
            )
        )

    def remove(self, keyed_documents: DataFrame, passages: DataFrame) -> DataFrame:
        """Remove the passages from each keyed document.

        Returns `doc_id`, `size`, `n_removed`, the maximal removed `spans`, and the `kept` bytes.
        """
        passage_bounds = passages.groupBy(KEY_COLUMNS).agg(
            sort_array(collect_set("origin")).alias("starts"),
            sort_array(collect_set(col("origin") + col("size"))).alias("ends"),
        )
        joined = join_findings(keyed_documents, passage_bounds).select(
            "doc_id", "content", "starts", "ends"
        )
        schema = "size bigint, n_removed bigint, spans array<struct<start: int, end: int>>, kept binary"
        return map_rows(joined, self._uncovered, schema, ["doc_id"])

    def _remainder(
        self, origin: int, content: bytes, run_starts: np.ndarray, run_stops: np.ndarray
    ) -> tuple:
        tokens = self._split(content)
        starts, ends = _find_gaps(run_starts, run_stops, len(tokens) - self.length + 1)
        ends += self.length - 1
        return (
            origin + starts,
            ends - starts,
            [self._join(tokens[start:end]) for start, end in zip(starts, ends)],
        )

    def _uncovered(self, content: bytes, starts: np.ndarray, ends: np.ndarray) -> tuple:
        tokens = self._split(content)
        if not len(starts):
            return len(tokens), 0, [], self._join(tokens)
        kept_bounds = _find_gaps(starts, ends, len(tokens))
        removed_spans = [
            (int(start), int(end))
            for start, end in zip(*_find_gaps(*kept_bounds, len(tokens)))
        ]
        parts = [self._join(tokens[start:end]) for start, end in zip(*kept_bounds)]
        separator = b" " if self.by_words else b""
        return (
            len(tokens),
            sum(end - start for start, end in removed_spans),
            removed_spans,
            separator.join(parts),
        )

    def _split(self, content: bytes) -> Sequence:
        return content.split() if self.by_words else content

    def _join(self, tokens: Sequence) -> bytes:
        return b" ".join(tokens) if self.by_words else tokens


def _find_gaps(
    starts: np.ndarray, ends: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the complement of the intervals within `range(size)`. Both `starts` and `ends` must be ascending."""
    gap_starts = np.concatenate([[0], ends])
    gap_ends = np.concatenate([starts, [size]])
    is_gap = gap_starts < gap_ends
    return gap_starts[is_gap], gap_ends[is_gap]
