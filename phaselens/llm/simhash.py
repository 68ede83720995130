"""Near-duplicate detection with 64-bit SimHash fingerprints.

Fingerprints within Hamming distance `d` match in at least `8 - d` of their eight bytes. An inverted index from
(position, byte) to fingerprints counts the bytes that each pair shares. Pairs that reach this threshold become
candidates, and their exact distance is then verified.

A single index for the whole corpus would have only 2,048 posting lists and take quadratic time. It is therefore
sharded using the same pigeonhole argument: at least half of the required matching bytes lie in one half of the
fingerprint. Each combination of that many bytes from one half is a *route*, a bitmask used to derive a shard key,
so every near-duplicate pair shares at least one shard.
"""

from dataclasses import dataclass
from itertools import batched, combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, ceil, coalesce, col, count, explode, expr, lit

from phaselens.llm.arrays import concat_ranges, find_runs
from phaselens.llm.batches import map_groups, map_rows, values
from phaselens.llm.corpus import (
    IDENTITY_COLUMNS,
    to_keyed_documents,
    deduplicate_by_decisions,
    spill_to_storage,
)
from phaselens.operators.components import connected_components
from phaselens.operators.joins import lookup_join

_SEED = 42
_FINGERPRINT_BYTES = 8
_SHINGLES_PER_BATCH = 1 << 16
# The number of pairs in a batch scales with row count times tile size, so limit batches to a few thousand rows.
_INDEX_BYTES = 64 << 10


@dataclass(frozen=True)
class SimHashDedup:
    """Clusters documents whose fingerprints of `shingle_words`-word shingles differ in at most `max_distance` bits.

    A shard with more than `tile_size` fingerprints is indexed in overlapping tiles of about that size.
    """

    shingle_words: int = 3
    max_distance: int = 3
    tile_size: int = 512

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or self.tile_size < 2
            or not 0 <= self.max_distance <= _FINGERPRINT_BYTES - 2
        ):
            raise ValueError(
                "shingles need a word, tiles two fingerprints, and the distance must be from 0 to 6"
            )

    def groups(self, documents: DataFrame) -> DataFrame:
        """Return each row's `fingerprint` and, as `component_id`, the smallest id in its connected component.

        Texts without words, including null and empty ones, have fingerprint zero and are clustered like any other.
        Duplicate rows get the same result. The component id is null only if all ids in the component are null.
        """
        fingerprints = spill_to_storage(
            map_rows(
                to_keyed_documents(documents),
                lambda content: [self.fingerprint(content)],
                "fingerprint bigint",
                IDENTITY_COLUMNS,
            )
        )
        distinct_fingerprints = spill_to_storage(
            fingerprints.groupBy("fingerprint").agg(
                F.min("doc_id").alias("first"), count("*").alias("n")
            )
        )
        components = connected_components(self.links(distinct_fingerprints)).selectExpr(
            "node AS fingerprint", "component"
        )
        duplicates = spill_to_storage(
            distinct_fingerprints.join(components, "fingerprint", "left")
            .filter("n > 1 OR component IS NOT NULL")
            .selectExpr(
                "fingerprint", "first", "coalesce(component, fingerprint) AS component"
            )
        )
        n_duplicates = duplicates.count()
        min_ids = duplicates.groupBy("component").agg(F.min("first").alias("smallest"))
        labels = lookup_join(
            duplicates, min_ids, ["component"], table_rows=n_duplicates
        ).select("fingerprint", "smallest")
        labelled = lookup_join(
            fingerprints, labels, ["fingerprint"], "left", n_duplicates
        )
        return labelled.select(
            *IDENTITY_COLUMNS,
            "fingerprint",
            coalesce("smallest", "doc_id").alias("component_id"),
        )

    def drop_copies(self, documents: DataFrame) -> DataFrame:
        """Keep the document with the smallest id in each component.

        Distinct texts that tie on id are all kept. Duplicate rows are reduced to one.
        """
        return deduplicate_by_decisions(
            documents,
            self.groups(documents).withColumn("kept", expr("doc_id <=> component_id")),
        )

    def fingerprint(self, content: bytes) -> int:
        """Compute the SimHash of the ASCII-lowercased text as a signed integer.

        A bit is set if it is set in the XXH64 hash of more than half the shingles.
        """
        words = content.lower().split()
        shifted = (
            islice(words, start, None)
            for start in range(min(self.shingle_words, len(words)))
        )
        hashes = map(xxhash.xxh64_digest, map(b" ".join, zip(*shifted)), repeat(_SEED))
        votes = np.zeros(8 * _FINGERPRINT_BYTES, np.int64)
        for batch in batched(hashes, _SHINGLES_PER_BATCH):
            bits = np.unpackbits(np.frombuffer(b"".join(batch), np.uint8)).reshape(
                len(batch), -1
            )
            votes += 2 * bits.sum(axis=0, dtype=np.int32) - len(batch)
        return int.from_bytes(np.packbits(votes > 0).tobytes(), signed=True)

    def links(self, fingerprints: DataFrame) -> DataFrame:
        """Return edges (a, b) between distinct fingerprints, giving the same components as all near-duplicate pairs."""
        routes = array(*(lit(route).cast("bigint") for route in self._routes()))
        sharded = fingerprints.select("fingerprint", explode(routes).alias("route"))
        sharded = sharded.selectExpr(
            "*", "xxhash64(route, fingerprint & route) AS shard"
        )
        skewed_sizes = (
            sharded.groupBy("shard").count().filter(col("count") > self.tile_size)
        )
        skewed_shards = spill_to_storage(
            skewed_sizes.select(
                "shard", ceil(2 * col("count") / self.tile_size).alias("parts")
            )
        )
        # Build a tile for each pair of parts of a skewed shard, so any two of its fingerprints share a tile.
        tiled = (
            lookup_join(
                sharded, skewed_shards, ["shard"], "left", skewed_shards.count()
            )
            .selectExpr("*", "pmod(xxhash64(fingerprint), parts) AS part")
            .selectExpr(
                "*",
                "explode_outer(array_remove(sequence(0, parts - 1), part)) AS other",
            )
            .selectExpr(
                "fingerprint",
                "route",
                "xxhash64(shard, least(part, other), greatest(part, other)) AS tile",
            )
        )
        return spill_to_storage(
            map_groups(
                tiled,
                "tile",
                self._link_tiles,
                "a bigint, b bigint",
                max_bytes=_INDEX_BYTES,
            )
        )

    @property
    def _route_bytes(self) -> int:
        return (_FINGERPRINT_BYTES - self.max_distance + 1) // 2

    def _routes(self) -> list[int]:
        """Return the bitmask that selects each route's bytes."""
        halves = (
            range(_FINGERPRINT_BYTES // 2),
            range(_FINGERPRINT_BYTES // 2, _FINGERPRINT_BYTES),
        )
        byte_combinations = [
            positions
            for half in halves
            for positions in combinations(half, self._route_bytes)
        ]
        masks = np.array(
            [
                sum(0xFF << 8 * position for position in positions)
                for positions in byte_combinations
            ],
            np.uint64,
        )
        return masks.view(np.int64).tolist()

    def _link_tiles(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        fingerprints = values(batch["fingerprint"])
        left, right, n_shared = _count_shared_bytes(
            fingerprints, values(batch["route"]), values(batch["tile"])
        )
        is_candidate = (
            n_shared + self._route_bytes >= _FINGERPRINT_BYTES - self.max_distance
        )
        left = left[is_candidate]
        right = right[is_candidate]
        is_match = (
            np.bitwise_count((fingerprints[left] ^ fingerprints[right]).view(np.uint64))
            <= self.max_distance
        )
        nodes, node_ids = np.unique(fingerprints, return_inverse=True)
        roots = nodes[
            _find_component_roots(
                len(nodes), node_ids[left[is_match]], node_ids[right[is_match]]
            )
        ]
        return roots[roots != nodes], nodes[roots != nodes]


def _count_shared_bytes(
    fingerprints: np.ndarray, routes: np.ndarray, tiles: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return row pairs within a tile that share a (position, byte) outside their route, and how many they share."""
    tiles = np.unique(tiles, return_inverse=True)[1]
    packed_pairs = []
    for shift in range(0, 8 * _FINGERPRINT_BYTES, 8):
        rows = np.flatnonzero(routes >> shift & 0xFF == 0)
        keys = tiles[rows] << 8 | fingerprints[rows] >> shift & 0xFF
        key_order = np.argsort(keys, kind="stable")
        postings, (run_starts, run_stops) = rows[key_order], find_runs(keys[key_order])
        next_indices = np.arange(1, len(rows) + 1)
        n_following = np.repeat(run_stops, run_stops - run_starts) - next_indices
        packed_pairs.append(
            np.repeat(postings << 32, n_following)
            | postings[concat_ranges(next_indices, n_following)]
        )
    pairs, n_shared = np.unique(np.concatenate(packed_pairs), return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, n_shared


def _find_component_roots(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's connected component."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    return roots
