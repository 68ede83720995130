"""Remove duplicate byte strings using blockwise suffix arrays.

The suffix array of the corpus is too large for one machine, so suffixes are partitioned by content. The window at
the start of each suffix is keyed by an *anchor*, a minimiser that is the same for identical windows. Consecutive
windows usually share an anchor and are shuffled together as one *snippet*; windows whose anchor occurs only once are
filtered out beforehand. Each task concatenates the snippets of several anchors into a block and sorts its suffixes
one bucket at a time, using a difference cover to break ties on long common prefixes. A window is a duplicate if it
equals an adjacent window in sorted order.
"""

from functools import partial, reduce
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from phaselens.llm.arrays import (
    find_minimisers,
    sizes_to_offsets,
    concat_ranges,
    find_runs,
    hash_windows,
)
from phaselens.llm.batches import explode_rows, map_groups, values
from phaselens.llm.corpus import to_keyed_documents, spill_to_storage
from phaselens.llm.sieve import (
    PASSAGE_COLUMNS,
    DuplicateWindowFilter,
    count_occurrences,
)
from phaselens.llm.suffix_array import sort_suffixes_in_buckets, get_substring_view
from phaselens.operators.joins import lookup_join

_SNIPPET_COLUMNS = ["anchor", "lead", "content"]
"""The anchor hash, the anchor's byte offset within the snippet, and the snippet content."""

_BUCKET_BYTES = 8 << 20


def remove_repeated_bytes(
    documents: DataFrame, length: int = 200, snippets_per_anchor: int = 512
) -> DataFrame:
    """Remove every substring of `length` bytes that occurs more than once, within or across documents.

    Returns `doc_id`, `n_bytes`, `n_removed`, the maximal removed `spans`, and the `kept` bytes, which may begin or
    end inside a multi-byte character. Substrings are compared byte for byte. All occurrences are removed, including
    the first, so duplicate rows each lose all their windows. Nothing is removed from texts shorter than `length`,
    including null and empty ones. Anchors with more than `snippets_per_anchor` distinct snippets are split, which
    bounds the block size without affecting the result.
    """
    window_filter = DuplicateWindowFilter(length, by_words=False)
    keyed_documents = to_keyed_documents(documents)
    passages = window_filter.whole(keyed_documents)
    anchors = explode_rows(
        passages,
        lambda content: _find_anchors(content, length)[:3],
        "anchor bigint, first int, stop int",
        PASSAGE_COLUMNS,
    )
    passages = window_filter.strike(
        passages, count_occurrences(anchors, ["anchor"]).filter("copies = 1")
    )
    snippets = explode_rows(
        passages.select(*PASSAGE_COLUMNS, "content"),
        partial(_extract_snippets, length=length),
        "anchor bigint, first int, stop int, lead int, copies bigint, content binary",
        PASSAGE_COLUMNS,
    )
    unique_runs = map_groups(
        _rebalance_snippets(snippets, length, snippets_per_anchor),
        "anchor",
        partial(_find_unique_runs, length=length),
        "first int, stop int",
        PASSAGE_COLUMNS,
    )
    return window_filter.remove(
        keyed_documents, window_filter.strike(passages, unique_runs)
    ).withColumnRenamed("size", "n_bytes")


def _find_anchors(content: bytes, length: int) -> tuple[np.ndarray, ...]:
    """Return the anchor hash, start, stop and relative anchor offset of each run of windows that share an anchor."""
    anchor_bytes = -(-length // 3)
    hashes = hash_windows(np.frombuffer(content, np.uint8), anchor_bytes)
    anchor_starts = find_minimisers(hashes, length - anchor_bytes + 1)
    run_starts, run_stops = find_runs(anchor_starts)
    return (
        hashes[anchor_starts[run_starts]].view(np.int64),
        run_starts,
        run_stops,
        anchor_starts[run_starts] - run_starts,
    )


def _extract_snippets(content: bytes, length: int) -> tuple:
    """Return a passage's distinct snippets. Without deduplication, periodic text would yield nearly one per byte."""
    anchors, run_starts, run_stops, anchor_offsets = _find_anchors(content, length)
    seen: dict[bytes, int] = {}
    spans = enumerate(zip(run_starts.tolist(), (run_stops + length - 1).tolist()))
    first_occurrences = np.array(
        [seen.setdefault(content[start:end], run_id) for run_id, (start, end) in spans],
        np.int64,
    )
    run_ids = np.fromiter(seen.values(), np.int64)
    return (
        anchors[run_ids],
        run_starts[run_ids],
        run_stops[run_ids],
        anchor_offsets[run_ids],
        np.bincount(first_occurrences)[run_ids],
        list(seen),
    )


def _rebalance_snippets(
    snippets: DataFrame, length: int, snippets_per_anchor: int
) -> DataFrame:
    """Deduplicate snippets, summing their `copies`, and split skewed anchors that exceed `snippets_per_anchor`."""
    parts = []
    for windows_per_part in (isqrt(length), 1, None):
        snippets = spill_to_storage(
            count_occurrences(snippets, _SNIPPET_COLUMNS, col("copies"))
        )
        anchor_counts = snippets.groupBy("anchor").count()
        skewed_anchors = spill_to_storage(
            anchor_counts.filter(col("count") > snippets_per_anchor).select("anchor")
        )
        n_skewed = skewed_anchors.count()
        if not n_skewed or windows_per_part is None:
            break
        parts.append(
            lookup_join(snippets, skewed_anchors, ["anchor"], "left_anti", n_skewed)
        )
        snippets = _split_snippets(
            lookup_join(snippets, skewed_anchors, ["anchor"], "left_semi", n_skewed),
            length,
            windows_per_part,
        )
    return reduce(DataFrame.unionByName, parts, snippets)


def _split_snippets(
    snippets: DataFrame, length: int, windows_per_part: int
) -> DataFrame:
    """Split snippets into parts of up to `windows_per_part` windows, each anchored on the bytes its windows share.

    Split points are relative to the old anchor, so identical windows still get identical anchors. A single-window
    part is anchored on the whole window, so only identical windows share its anchor.
    """
    steps_expr = f"sequence((lead - (stop - first - 1)) div {windows_per_part}, lead div {windows_per_part})"
    last_window_expr = f"CAST(lead - step * {windows_per_part} AS int)"
    parts = snippets.selectExpr("*", f"explode({steps_expr}) AS step").selectExpr(
        "*",
        f"greatest({last_window_expr} - {windows_per_part} + 1, 0) AS start",
        f"least({last_window_expr} + 1, stop - first) AS end",
    )
    return parts.selectExpr(
        *PASSAGE_COLUMNS,
        f"xxhash64(substring(content, {last_window_expr} + 1, {length - windows_per_part + 1})) AS anchor",
        "first + start AS first",
        "first + end AS stop",
        "lead - start AS lead",
        "copies",
        f"substring(content, start + 1, end - start + {length - 1}) AS content",
    )


def _find_unique_runs(block: pa.RecordBatch, length: int) -> list:
    """Find the runs of windows that occur only once, using the suffix array of a block of snippets."""
    text = b"".join(values(block["content"]))
    snippet_starts = values(block["first"])
    n_windows = values(block["stop"]) - snippet_starts
    offsets = sizes_to_offsets(n_windows + length - 1)
    window_starts = concat_ranges(offsets[:-1], n_windows)
    # Snippet index of the window at each offset, reset to -1 once the window is known to be a duplicate.
    snippet_ids = np.full(len(text), -1, np.int32)
    snippet_ids[window_starts] = np.repeat(
        np.where(values(block["copies"]) == 1, np.arange(len(block)), -1), n_windows
    )

    windows = get_substring_view(text, length)
    suffixes = window_starts[:0]
    for bucket in sort_suffixes_in_buckets(
        text, window_starts, max(1, _BUCKET_BYTES // length)
    ):
        suffixes = np.concatenate([suffixes[-1:], bucket])
        sorted_windows = windows[suffixes]
        duplicate_indices = np.flatnonzero(sorted_windows[1:] == sorted_windows[:-1])
        snippet_ids[suffixes[duplicate_indices]] = snippet_ids[
            suffixes[duplicate_indices + 1]
        ] = -1

    run_starts, run_stops = find_runs(snippet_ids)
    run_starts, run_stops = (
        run_starts[snippet_ids[run_starts] >= 0],
        run_stops[snippet_ids[run_starts] >= 0],
    )
    run_snippet_ids = snippet_ids[run_starts]
    shifts = snippet_starts[run_snippet_ids] - offsets[run_snippet_ids]
    return [
        *block.select(PASSAGE_COLUMNS).take(run_snippet_ids).columns,
        run_starts + shifts,
        run_stops + shifts,
    ]
