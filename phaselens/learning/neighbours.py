"""Approximate nearest-neighbour search for jobs with similar I/O, using an inverted-file (IVF) index of pattern mixes.

K-means on a bounded sample partitions the space into cells. Each job is indexed in its nearest cell, and each
distinct mix is a query that probes its nearest few cells. Jobs sharing a mix are capped at the number a query can return.

The jobs in a query's own cell give its search radius (`reach`), an upper bound on the distance to its nearest
neighbours. Cells and candidates outside that radius are pruned, which does not change the results.
"""

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    collect_list,
    expr,
    sort_array,
    struct,
    xxhash64,
)

from phaselens.learning.features import compute_pattern_mixes
from phaselens.operators.joins import lookup_join
from phaselens.operators.ranking import top_k
from phaselens.operators.staging import (
    partitions_for,
    materialize,
    materialize_with_metrics,
)
from phaselens.schema import PATTERN_COUNT

# Pickle this module's functions by value, so the package need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SAMPLES_PER_CELL = 32
_LLOYD_ITERATIONS = 5
_DISTANCES_PER_BATCH = 1 << 16
_ROUNDING_MARGIN = 1e-5


def find_similar_jobs(
    phases: DataFrame,
    k: int = 5,
    probes: int = 16,
    max_sample: int = 1 << 18,
    tile_size: int = 2048,
) -> DataFrame:
    """Return the `k` approximate nearest neighbours of each job with a pattern mix, ranked by Euclidean `distance`.

    Distances are exact, and increasing `probes` improves recall. Centroids are fitted on at most `max_sample`
    mixes. A task compares about `tile_size` queries with as many candidates at a time, regardless of cell skew.
    """
    jobs = materialize(compute_pattern_mixes(phases))
    indexed_jobs, n_mixes = materialize_with_metrics(
        top_k(jobs, ["job_id"], k + 1, ["mix"]), "count_if(rank = 1)"
    )
    if not n_mixes:
        return jobs.selectExpr(
            "job_id", "0 AS rank", "job_id AS similar_job_id", "0D AS distance"
        )
    centroids = _fit_centroids(indexed_jobs.filter("rank = 1"), n_mixes, max_sample)
    # No cell is empty, so probing k + 1 cells yields k neighbours even for an outlier.
    assignments = materialize(
        _assign_cells(indexed_jobs, centroids, k + 1, max(probes, k + 1))
    )

    def search_tile(tile: pa.Table) -> pa.Table:
        return _find_nearest_in_tile(tile.sort_by("job_id"), k + 1)

    tiles = _build_tiles(assignments, len(centroids), tile_size).groupBy(
        "cell", "row", "column"
    )
    candidates = tiles.applyInArrow(
        search_tile, "asker bigint, similar_job_id bigint, distance double"
    )
    neighbours = top_k(
        candidates, ["distance", "similar_job_id"], k + 1, ["asker"]
    ).groupBy("asker")
    neighbours = neighbours.agg(
        sort_array(collect_list(struct("distance", "similar_job_id"))).alias("nearest")
    )
    # Sorting by an array of doubles is slow in Spark. Leading with the hash means only equal mixes are compared.
    join_keys = "xxhash64(mix) AS mix_hash", "mix"
    neighbours_by_mix = indexed_jobs.selectExpr("job_id AS asker", *join_keys).join(
        neighbours, "asker"
    )
    explode_expr = f"posexplode(slice(filter(nearest, job -> job.similar_job_id != job_id), 1, {k:d})) AS (place, job)"
    joined = lookup_join(
        jobs.selectExpr("job_id", *join_keys),
        neighbours_by_mix,
        ["mix_hash", "mix"],
        table_rows=n_mixes * PATTERN_COUNT,
    )
    ranked = joined.selectExpr("job_id", explode_expr)
    return ranked.selectExpr(
        "job_id", "place + 1 AS rank", "job.similar_job_id", "job.distance"
    )


def _fit_centroids(mixes: DataFrame, n_mixes: int, max_sample: int) -> np.ndarray:
    n_cells = max(1, min(math.isqrt(n_mixes), max_sample // _SAMPLES_PER_CELL))
    sample_rows = (
        mixes.orderBy(xxhash64("job_id"))
        .limit(n_cells * _SAMPLES_PER_CELL)
        .select("mix")
        .collect()
    )
    sample = np.array([row.mix for row in sample_rows])
    centroids = sample[:n_cells]
    for _ in range(_LLOYD_ITERATIONS):
        cells = _find_k_nearest(sample, centroids, 1).ravel()
        sums = centroids.copy()
        np.add.at(sums, cells, sample)
        centroids = sums / (np.bincount(cells, minlength=n_cells)[:, None] + 1)
    return centroids[np.unique(_find_k_nearest(sample, centroids, 1))]


def _nearest_cell(centroids: np.ndarray) -> Column:
    def find_nearest_cell(mixes: pa.Array) -> pa.Array:
        return pa.array(
            _find_k_nearest(_to_matrix(mixes), centroids, 1).ravel(), pa.int32()
        )

    return arrow_udf(find_nearest_cell, "int")("mix")


def _assign_cells(
    indexed_jobs: DataFrame, centroids: np.ndarray, k: int, probes: int
) -> DataFrame:
    """Add each job's `cell`, a search radius (`reach`) covering `k` jobs, and the `cells` to probe within that radius."""

    def assign_probe_cells(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells, starts, sizes = np.unique(
                batch["cell"].to_numpy(), return_index=True, return_counts=True
            )
            for cell, start, size in zip(cells, starts, sizes):
                yield _add_search_radius(
                    batch.slice(start, size), centroids[cell], centroids, k, probes
                )

    # Any subset of a cell gives a valid search radius, so a skewed cell can be split across partitions and batches.
    with_cell = indexed_jobs.withColumn("cell", _nearest_cell(centroids))
    by_cell = with_cell.repartitionByRange(
        partitions_for(indexed_jobs), "cell", "job_id"
    ).sortWithinPartitions("cell")
    return by_cell.mapInArrow(
        assign_probe_cells,
        f"{with_cell.schema.toDDL()}, reach double, cells array<int>",
    )


def _add_search_radius(
    jobs: pa.RecordBatch,
    cell_centroid: np.ndarray,
    centroids: np.ndarray,
    k: int,
    probes: int,
) -> pa.RecordBatch:
    """Add the search radius (`reach`) and the `cells` to probe for jobs in one cell; see `_assign_cells`.

    Pruning relies on every other cell lying beyond the hyperplane midway between its centroid and `cell_centroid`.
    """
    mixes = _to_matrix(jobs["mix"])
    reach = np.full(len(mixes), np.inf)
    if len(mixes) >= k:
        reach = (
            np.linalg.norm(
                mixes - mixes[_find_k_nearest(mixes, mixes, k)[:, -1]], axis=1
            )
            + _ROUNDING_MARGIN
        )
    cells = _find_k_nearest(mixes, centroids, probes)
    centroid_offsets = centroids - cell_centroid
    centroid_distances = np.linalg.norm(centroid_offsets, axis=1)[cells]
    projections = np.einsum(
        "jp,jcp->jc", mixes - cell_centroid, centroid_offsets[cells]
    ) / np.where(centroid_distances > 0, centroid_distances, 1)
    in_radius = (centroid_distances / 2 - projections <= reach[:, None]) | (
        centroid_distances < _ROUNDING_MARGIN
    )
    probe_cells = pa.ListArray.from_arrays(
        np.append(0, in_radius.sum(axis=1).cumsum()), cells[in_radius].astype(np.int32)
    )
    return jobs.append_column("reach", pa.array(reach)).append_column(
        "cells", probe_cells
    )


def _build_tiles(assignments: DataFrame, n_cells: int, tile_size: int) -> DataFrame:
    """Salt and replicate each cell's queries and candidates so that every pair occurs in exactly one tile."""
    candidates = assignments.selectExpr(
        "job_id", "mix", "reach", "false AS asks", "cell"
    )
    entries = candidates.union(
        assignments.filter("rank = 1").selectExpr(
            "job_id", "mix", "reach", "true", "explode(cells)"
        )
    )
    grid_shapes = entries.groupBy("cell").agg(
        expr(f"ceil(count_if(asks) / {tile_size:d}) AS rows"),
        expr(f"ceil(count_if(NOT asks) / {tile_size:d}) AS columns"),
    )
    return (
        lookup_join(
            entries,
            grid_shapes.filter("rows > 0 AND columns > 0"),
            ["cell"],
            table_rows=n_cells,
        )
        .selectExpr("*", "pmod(xxhash64(job_id), if(asks, rows, columns)) AS own")
        .selectExpr("*", "explode(sequence(0, if(asks, columns, rows) - 1)) AS other")
        .selectExpr(
            *candidates.columns,
            "if(asks, own, other) AS row",
            "if(asks, other, own) AS column",
        )
    )


def _find_nearest_in_tile(tile: pa.Table, k: int) -> pa.Table:
    job_ids = tile["job_id"].to_numpy()
    mixes = _to_matrix(tile["mix"].combine_chunks())
    is_query = tile["asks"].to_numpy()
    reach = tile["reach"].to_numpy()
    query_idx = np.flatnonzero(is_query)
    candidate_idx = np.flatnonzero(~is_query)
    query_idx = query_idx[
        _may_have_neighbour_in_radius(
            mixes[query_idx], reach[query_idx], mixes[candidate_idx]
        )
    ]
    neighbour_idx = candidate_idx[
        _find_k_nearest(mixes[query_idx], mixes[candidate_idx], k)
    ]
    query_idx = np.repeat(query_idx, neighbour_idx.shape[1])
    neighbour_idx = neighbour_idx.ravel()
    distances = np.linalg.norm(mixes[query_idx] - mixes[neighbour_idx], axis=1)
    pairs = pa.table(
        {
            "asker": job_ids[query_idx],
            "similar_job_id": job_ids[neighbour_idx],
            "distance": distances,
        }
    )
    return pairs.filter(pa.array(distances <= reach[query_idx]))


def _may_have_neighbour_in_radius(
    queries: np.ndarray, reach: np.ndarray, candidates: np.ndarray
) -> np.ndarray:
    """Flag every query with a candidate within `reach`. This fast float32 prefilter allows a few false positives."""
    left = np.column_stack([queries, np.ones(len(queries))]).astype(np.float32)
    right = np.vstack([-2 * candidates.T, (candidates**2).sum(axis=1)]).astype(
        np.float32
    )
    batches = np.array_split(
        left, 1 + len(queries) * len(candidates) // (4 * _DISTANCES_PER_BATCH)
    )
    min_sq_distances = np.concatenate(
        [(batch @ right).min(axis=1) for batch in batches]
    ) + (queries**2).sum(axis=1)
    return min_sq_distances <= reach**2 + _ROUNDING_MARGIN


def _find_k_nearest(queries: np.ndarray, candidates: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each query's `k` nearest candidates, nearest first, breaking ties by lowest index."""
    sq_norms = (candidates**2).sum(axis=1)
    scaled_candidates = np.ascontiguousarray(-2 * candidates.T)
    neighbour_idx = np.empty((len(queries), min(k, len(candidates))), np.intp)
    batch_size = -(-_DISTANCES_PER_BATCH // len(candidates))
    for start in range(0, len(queries), batch_size):
        scores = queries[start : start + batch_size] @ scaled_candidates
        scores += sq_norms
        # Round off the low-order bits, which depend on a query's position in the batch, to keep results deterministic.
        scores *= 1e12
        np.rint(scores, out=scores)
        rows = np.arange(len(scores))
        for idx_at_rank in neighbour_idx[start : start + batch_size].T:
            idx_at_rank[:] = scores.argmin(axis=1)
            scores[rows, idx_at_rank] = np.inf
    return neighbour_idx


def _to_matrix(mixes: pa.ListArray) -> np.ndarray:
    return mixes.flatten().to_numpy().reshape(-1, PATTERN_COUNT)
