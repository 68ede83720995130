"""Exact co-occurrence of jobs in phases, computed without shuffling or storing job pairs.

A *job set* (`crowd` in column and attribute names) is a distinct set of at least two jobs, with its phase count and
total duration. The co-occurrence matrix is the product of the set-by-job incidence matrix's transpose with that
matrix, and is computed in *tiles*. Job ids are range-partitioned into narrow *rows* and wide *columns*, and each job
set is sent, as two lists, to every tile whose row and column contain some of its jobs. A task aggregates a tile in
small batches of jobs, visiting only pairs that occur, and emits only each job's partner count and top partners.

Rows and columns widen as the job count grows, so a set with scattered ids is not split into individual pairs. Within
a tile, jobs in the same job sets form an *equivalence class*, which reduces a concurrency spike of any size to a
few cells.
"""

import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    desc,
    expr,
    monotonically_increasing_id,
    sort_array,
)

from phaselens.functions import phase
from phaselens.operators.ranking import top_k
from phaselens.operators.running import with_running_aggregates
from phaselens.operators.staging import materialize_with_metrics

# Pickle the tile functions by value, so the package need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_JOBS = 2048
"""Slots per block. A job uses one slot per `_JOB_SETS_PER_SLOT` of its job sets, which bounds a tile's list sizes."""

_JOB_SETS_PER_SLOT = 32
# Target number of tile rows and columns, exceeded only once they reach their maximum width in blocks.
_ROWS, _MAX_ROW_BLOCKS = 128, 16
_COLUMNS, _MAX_COLUMN_BLOCKS = 8, 128
_MEMBERSHIPS_PER_PARTITION = 1 << 18

_MEASURES = ("n_phases", "duration")
_CELLS_PER_BATCH = 1 << 20
_TILED_JOB_SET_SCHEMA = "row bigint, column bigint, jobs array<bigint>, partners array<bigint>, n_phases bigint, duration bigint"
_TILE_RESULT_SCHEMA = "job_id bigint, n_partners bigint, " + ", ".join(
    f"{name} array<bigint>" for name in ("partner_id", *_MEASURES)
)


class PartnerGraph:
    """Co-occurrence graph of jobs that share active phases with a positive duration."""

    def __init__(self, phases: DataFrame, block_jobs: int = BLOCK_JOBS):
        self._block_jobs = block_jobs
        self._crowds, self._n_seats = materialize_with_metrics(
            phases.filter(phase.is_active_with_duration() & expr("size(jobs) > 1"))
            .groupBy(sort_array(phase.known_jobs()).alias("jobs"))
            .agg(count("*").alias("n_phases"), F.sum("duration").alias("duration"))
            .withColumn("crowd", monotonically_increasing_id())
            .filter("size(jobs) > 1"),
            "coalesce(sum(size(jobs)), 0)",
        )

    def cliques(self) -> DataFrame:
        """Return the graph as numbered cliques of `jobs`. A pair's shared time is the total `duration` of its cliques."""
        return self._crowds.selectExpr("jobs", "duration", "crowd AS clique")

    def partner_counts(self) -> DataFrame:
        """Return `n_partners` for each job with at least one partner."""
        return (
            self._tile_results(k=0)
            .groupBy("job_id")
            .agg(F.sum("n_partners").alias("n_partners"))
        )

    def top_partners(self, k: int = 3) -> DataFrame:
        """Return each job's top `k` partners by shared time, breaking ties by smallest partner id."""
        candidates = self._tile_results(k).selectExpr(
            "job_id", "inline(arrays_zip(partner_id, n_phases, duration))"
        )
        ranked = top_k(candidates, [desc("duration"), "partner_id"], k, ["job_id"])
        return ranked.selectExpr(
            "job_id", "rank", "partner_id", "n_phases", "duration AS shared_duration"
        )

    def tiled_crowds(self) -> DataFrame:
        """Split each job set by tile, listing its `jobs` in the `row` range and its `partners` in the `column` range."""
        row_starts, column_starts = self._tile_bounds()

        def split_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for job_sets in batches:
                yield from _split_into_tiles(job_sets, row_starts, column_starts)

        return self._crowds.select("jobs", *_MEASURES).mapInArrow(
            split_batches, _TILED_JOB_SET_SCHEMA
        )

    def _tile_bounds(self) -> list[np.ndarray]:
        """Return the first job id of each row range and each column range."""
        memberships = self._crowds.selectExpr("explode(jobs) AS job_id")
        job_slots = memberships.groupBy("job_id").agg(
            expr(f"ceil(count(*) / {_JOB_SETS_PER_SLOT}) AS places")
        )
        job_slots, n_slots = materialize_with_metrics(
            job_slots, "coalesce(sum(places), 0)"
        )
        n_blocks = n_slots // self._block_jobs
        widths = min(n_blocks // _ROWS + 1, _MAX_ROW_BLOCKS), min(
            n_blocks // _COLUMNS + 1, _MAX_COLUMN_BLOCKS
        )
        ranges_sql = ", ".join(
            f"places_before div {width * self._block_jobs:d}" for width in widths
        )
        job_ranges = with_running_aggregates(job_slots, {"places": "sum"}, ["job_id"])
        job_ranges = job_ranges.selectExpr(
            "job_id", f"posexplode(array({ranges_sql})) AS (axis, range)"
        )
        starts = (
            job_ranges.groupBy("axis", "range")
            .agg(F.min("job_id").alias("job_id"))
            .collect()
        )
        return [
            np.sort([start.job_id for start in starts if start.axis == axis])
            for axis in range(len(widths))
        ]

    def _tile_results(self, k: int) -> DataFrame:
        def aggregate_tile(tile: pa.Table) -> pa.Table:
            return _find_top_partners(tile, k)

        parallelism = self._crowds.sparkSession.sparkContext.defaultParallelism
        tiles = self.tiled_crowds().repartition(
            max(parallelism, self._n_seats // _MEMBERSHIPS_PER_PARTITION),
            "row",
            "column",
        )
        return tiles.groupBy("row", "column").applyInArrow(
            aggregate_tile, _TILE_RESULT_SCHEMA
        )


def _split_into_tiles(
    job_sets: pa.RecordBatch, *bounds: np.ndarray
) -> Iterator[pa.RecordBatch]:
    (left_set_ids, rows, jobs), (right_set_ids, columns, partners) = (
        _split_lists_by_range(job_sets["jobs"], starts) for starts in bounds
    )
    (left_first_jobs, left_sizes), (right_first_jobs, right_sizes) = (
        (
            job_lists.values.to_numpy()[job_lists.offsets.to_numpy()[:-1]],
            job_lists.value_lengths().to_numpy(),
        )
        for job_lists in (jobs, partners)
    )
    for batch in _batch_indices(
        job_sets["jobs"].value_lengths().to_numpy()[left_set_ids]
    ):
        left_idx, right_idx = _join_on_job_set(batch, left_set_ids, right_set_ids)
        # Drop entries that are only a self-pair: they carry no information, and a frequent job's would skew one tile.
        has_pair = (left_sizes[left_idx] + right_sizes[right_idx] > 2) | (
            left_first_jobs[left_idx] != right_first_jobs[right_idx]
        )
        left_idx, right_idx = left_idx[has_pair], right_idx[has_pair]
        tile_data = {
            "row": rows[left_idx],
            "column": columns[right_idx],
            "jobs": jobs.take(left_idx),
            "partners": partners.take(right_idx),
        }
        yield pa.record_batch(
            tile_data
            | {
                measure: job_sets[measure].take(left_set_ids[left_idx])
                for measure in _MEASURES
            }
        )


def _split_lists_by_range(
    job_lists: pa.ListArray, range_starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, pa.ListArray]:
    """Split sorted lists at range boundaries and return each segment's parent list index, range index and jobs."""
    parent_idx = job_lists.value_parent_indices().to_numpy()
    jobs = job_lists.flatten().to_numpy()
    range_idx = np.searchsorted(range_starts, jobs, side="right") - 1
    offsets = np.flatnonzero(
        np.diff(parent_idx, prepend=-1) | np.diff(range_idx, prepend=-1)
    )
    return (
        parent_idx[offsets],
        range_idx[offsets],
        pa.ListArray.from_arrays(np.append(offsets, len(jobs)), jobs),
    )


def _batch_indices(cell_counts: np.ndarray) -> list[np.ndarray]:
    """Split item indices into contiguous batches whose `cell_counts` sum to about `_CELLS_PER_BATCH`."""
    return np.split(
        np.arange(len(cell_counts)),
        np.flatnonzero(np.diff(np.cumsum(cell_counts) // _CELLS_PER_BATCH)) + 1,
    )


def _join_on_job_set(
    left_idx: np.ndarray, left_set_ids: np.ndarray, right_set_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Join each index in `left_idx` to all right indices with the same job set. `right_set_ids` must be sorted."""
    starts, ends = (
        np.searchsorted(right_set_ids, left_set_ids[left_idx], side)
        for side in ("left", "right")
    )
    counts = ends - starts
    return np.repeat(left_idx, counts), np.repeat(
        ends - np.cumsum(counts), counts
    ) + np.arange(counts.sum())


class _TileAxis(NamedTuple):
    """One axis of a tile: its sorted `jobs` and the index in `jobs` of each job's representative (`stand_ins`).

    `crowds` (job set indices) and `seats` (representative indices) are parallel membership arrays, sorted by job set.
    """

    jobs: np.ndarray
    stand_ins: np.ndarray
    crowds: np.ndarray
    seats: np.ndarray


def _build_tile_axis(job_lists: pa.ListArray, reps_per_class: int) -> _TileAxis:
    """Build an axis that groups jobs into classes by 128-bit signature, each represented by its first `reps_per_class` jobs."""
    set_ids = job_lists.value_parent_indices().to_numpy()
    jobs, job_idx = np.unique(job_lists.flatten().to_numpy(), return_inverse=True)
    set_hashes = np.random.default_rng(0).integers(
        2**64, size=(2, len(job_lists)), dtype=np.uint64
    )
    signatures = np.zeros((2, len(jobs)), np.uint64)
    for signature, hashes in zip(signatures, set_hashes):
        np.add.at(signature, job_idx, hashes[set_ids])
    order = np.lexsort(signatures)
    positions = np.arange(len(jobs))
    class_starts = np.maximum.accumulate(
        positions * np.append(True, np.diff(signatures[:, order]).any(axis=0))
    )
    representatives = np.empty_like(order)
    representatives[order] = order[
        np.minimum(positions, class_starts + reps_per_class - 1)
    ]
    is_representative = representatives[job_idx] == job_idx
    return _TileAxis(
        jobs, representatives, set_ids[is_representative], job_idx[is_representative]
    )


def _aggregate_pair_measures(
    tile: pa.Table, left: _TileAxis, right: _TileAxis
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield sorted pairs of co-occurring representatives with summed measures. A left job's pairs stay in one batch."""
    measures = [tile[measure].to_numpy()[left.crowds] for measure in _MEASURES]
    job_order = np.argsort(left.seats, kind="stable")
    offsets = np.append(0, np.bincount(left.seats).cumsum())
    for batch in _batch_indices(
        np.bincount(left.seats, np.bincount(right.crowds)[left.crowds])
    ):
        left_idx, right_idx = _join_on_job_set(
            np.sort(job_order[offsets[batch[0]] : offsets[batch[-1] + 1]]),
            left.crowds,
            right.crowds,
        )
        pair_keys = left.seats[left_idx] * len(right.jobs) + right.seats[right_idx]
        order = np.argsort(pair_keys)
        pair_keys, left_idx = pair_keys[order], left_idx[order]
        group_starts = np.flatnonzero(np.diff(pair_keys, prepend=-1))
        yield *np.divmod(pair_keys[group_starts], len(right.jobs)), *(
            np.add.reduceat(values[left_idx], group_starts) for values in measures
        )


def _find_top_partners(tile: pa.Table, k: int) -> pa.Table:
    # Keep k + 1 candidates, since one of them may be the job itself.
    left = _build_tile_axis(tile["jobs"].combine_chunks(), 1)
    right = _build_tile_axis(tile["partners"].combine_chunks(), k + 1)
    n_represented = np.bincount(right.stand_ins)
    n_neighbors = np.zeros(len(left.jobs), np.int64)
    candidates = np.zeros((3, len(left.jobs), k + 1), np.int64)
    for left_idx, right_idx, n_phases, durations in _aggregate_pair_measures(
        tile, left, right
    ):
        group_starts = np.flatnonzero(np.diff(left_idx, prepend=-1))
        job_idx = left_idx[group_starts]
        group_sizes = np.diff(group_starts, append=len(left_idx))
        n_neighbors[job_idx] = np.add.reduceat(n_represented[right_idx], group_starts)
        for rank in range(k + 1):
            # Pairs are sorted, so taking the first maximum breaks ties by smallest partner id.
            max_idx = np.flatnonzero(
                durations
                == np.repeat(np.maximum.reduceat(durations, group_starts), group_sizes)
            )
            best_idx = max_idx[np.searchsorted(max_idx, group_starts)]
            candidates[:, job_idx, rank] = (
                right.jobs[right_idx[best_idx]],
                n_phases[best_idx],
                durations[best_idx],
            )
            durations[best_idx] = 0

    partners, _, durations = job_candidates = candidates[:, left.stand_ins]
    is_partner = (durations > 0) & (partners != left.jobs[:, None])
    is_partner &= is_partner.cumsum(axis=1) <= k
    offsets = np.append(0, is_partner.sum(axis=1).cumsum())
    list_columns = (
        pa.ListArray.from_arrays(offsets, column[is_partner])
        for column in job_candidates
    )
    n_partners = n_neighbors[left.stand_ins] - np.isin(left.jobs, right.jobs)
    return pa.table(
        [left.jobs, n_partners, *list_columns],
        ["job_id", "n_partners", "partner_id", *_MEASURES],
    )
