"""Weighted PageRank on a graph represented as cliques, at a cost linear in the total clique size.

From each clique, a node receives the sum of all members' contributions minus its own, so edges are never
materialized. Cliques are packed once into *shards* of bounded size, which are persisted and not reshuffled. Nodes
are hashed to *buckets*, and each iteration shuffles only one array in each direction between a shard and a bucket:
contributions (`offers`) to the shard, and partial sums back.
"""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, GroupedData

from phaselens.operators.running import with_running_aggregates
from phaselens.operators.staging import materialize, materialize_with_metrics

# Pickle this module's functions by value, so the package need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MEMBERS_PER_SHARD = 1 << 20
"""Target total number of clique members per shard. The actual number can differ by up to one clique."""

_ITERATIONS_PER_CHECKPOINT = 4
_HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_SHARD_SCHEMA = "shard bigint, nodes array<bigint>, buckets array<int>, seats array<int>, sizes array<int>, weights array<double>"
_PARTIAL_SUMS_SCHEMA = "shard bigint, bucket int, nodes array<bigint>, strength array<double>, received array<double>"
_CONTRIBUTIONS_SCHEMA = "shard bigint, bucket int, offers array<double>"


def page_rank(
    cliques_df: DataFrame,
    iterations: int,
    damping: float,
    shard_seats: int = MEMBERS_PER_SHARD,
) -> DataFrame:
    """Compute each `node`'s PageRank `score`, given cliques of at least two ascending `nodes` with a positive `weight`.

    An edge's weight is the total weight of the cliques that contain both nodes. `shard_seats` is the target
    number of clique members per shard. `cliques_df` is read several times.
    """
    n_members = cliques_df.selectExpr("coalesce(sum(size(nodes)), 1)").first()[0]
    n_shards = -(-n_members // shard_seats)

    def repartition_and_group(key: str, df: DataFrame) -> GroupedData:
        return df.repartition(n_shards, key).groupBy(key)

    # Order by median node: cliques with nearby medians tend to share nodes, which keeps the arrays short.
    sized_df = cliques_df.selectExpr(
        "nodes", "double(weight)", "bigint(size(nodes)) AS seats"
    )
    assigned_df = with_running_aggregates(
        sized_df.selectExpr("*", "nodes[int(seats div 2)] AS home"),
        {"seats": "sum"},
        ["home"],
    )
    assigned_df = assigned_df.selectExpr(
        "nodes", "weight", f"seats_before div {shard_seats:d} AS shard"
    )
    packed_df = materialize(
        repartition_and_group("shard", assigned_df).applyInArrow(
            lambda group: _pack_shard(group, n_shards), _SHARD_SCHEMA
        )
    )
    shards_df = (
        packed_df.repartition(n_shards, "shard").sortWithinPartitions("shard").persist()
    )
    try:
        sums_df = shards_df.groupBy("shard").applyInArrow(
            lambda shard: _propagate_contributions(shard, None), _PARTIAL_SUMS_SCHEMA
        )
        # Scores are stored as multiples of the uniform score 1/n. Starting with zero damping initializes them all to 1.
        current_damping = 0.0
        for iteration in range(1, iterations + 1):
            contributions = repartition_and_group(
                "shard",
                _compute_contributions(
                    repartition_and_group("bucket", sums_df), current_damping
                ),
            )
            sums_df, current_damping = (
                shards_df.groupBy("shard")
                .cogroup(contributions)
                .applyInArrow(_propagate_contributions, _PARTIAL_SUMS_SCHEMA),
                damping,
            )
            if iteration % _ITERATIONS_PER_CHECKPOINT == 0:
                sums_df = materialize(sums_df)
        scores_df, n_nodes = materialize_with_metrics(
            _final_scores(repartition_and_group("bucket", sums_df), current_damping),
            "count(*)",
        )
        return scores_df.selectExpr("node", f"score / {max(n_nodes, 1)} AS score")
    finally:
        shards_df.unpersist()


def _pack_shard(cliques: pa.Table, n_buckets: int) -> pa.Table:
    """Pack a shard into one row, with `nodes` sorted by bucket and each clique member's index into them as `seats`."""
    nodes, member_indices = np.unique(
        _flatten_lists(cliques["nodes"]), return_inverse=True
    )
    buckets = ((nodes.view(np.uint64) * _HASH_FACTOR >> 32) % n_buckets).astype(
        np.int32
    )
    order = np.argsort(buckets, kind="stable")
    arrays = {
        "nodes": nodes[order],
        "buckets": buckets[order],
        "seats": np.argsort(order).astype(np.int32)[member_indices],
        "sizes": _list_lengths(cliques["nodes"]),
        "weights": cliques["weight"].to_numpy(),
    }
    return pa.table(
        {"shard": cliques["shard"][:1]}
        | {
            name: _to_list_array(values, [len(values)])
            for name, values in arrays.items()
        }
    )


def _propagate_contributions(shard: pa.Table, offers: pa.Table) -> pa.Table:
    """Return one row per bucket with its nodes' incoming contributions and weighted degree (`strength`) in this shard."""
    nodes, buckets, member_indices, sizes, weights = map(
        _flatten_lists, shard.drop_columns("shard").columns
    )
    contributions = (
        _flatten_lists(offers.sort_by("bucket")["offers"])[member_indices]
        if offers
        else np.zeros(len(member_indices))
    )
    neighbor_sums = (
        np.repeat(np.add.reduceat(contributions, sizes.cumsum() - sizes), sizes)
        - contributions
    )
    buckets, lengths = np.unique(buckets, return_counts=True)
    return pa.table(
        {
            "shard": pa.repeat(shard["shard"][0], len(buckets)),
            "bucket": buckets,
            "nodes": _to_list_array(nodes, lengths),
            "strength": _to_list_array(
                np.bincount(member_indices, np.repeat(weights * (sizes - 1), sizes)),
                lengths,
            ),
            "received": _to_list_array(
                np.bincount(member_indices, np.repeat(weights, sizes) * neighbor_sums),
                lengths,
            ),
        }
    )


def _compute_contributions(buckets: GroupedData, damping: float) -> DataFrame:
    """For each row of partial sums, compute its nodes' outgoing contributions per unit of edge weight."""

    def compute_bucket_contributions(partial_sums: pa.Table) -> pa.Table:
        _, node_indices, scores = _compute_scores(partial_sums, damping)
        contributions = scores / np.bincount(
            node_indices, _flatten_lists(partial_sums["strength"])
        )
        return partial_sums.select(["shard", "bucket"]).append_column(
            "offers",
            _to_list_array(
                contributions[node_indices], _list_lengths(partial_sums["nodes"])
            ),
        )

    return buckets.applyInArrow(compute_bucket_contributions, _CONTRIBUTIONS_SCHEMA)


def _final_scores(buckets: GroupedData, damping: float) -> DataFrame:
    def compute_bucket_scores(partial_sums: pa.Table) -> pa.Table:
        nodes, _, scores = _compute_scores(partial_sums, damping)
        return pa.table({"node": nodes, "score": scores})

    return buckets.applyInArrow(compute_bucket_scores, "node bigint, score double")


def _compute_scores(
    partial_sums: pa.Table, damping: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a bucket's distinct nodes, the node index of each partial sum, and the node scores."""
    nodes, node_indices = np.unique(
        _flatten_lists(partial_sums["nodes"]), return_inverse=True
    )
    return (
        nodes,
        node_indices,
        1
        - damping
        + damping * np.bincount(node_indices, _flatten_lists(partial_sums["received"])),
    )


def _flatten_lists(lists: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy()


def _list_lengths(lists: pa.ChunkedArray) -> np.ndarray:
    return pc.list_value_length(lists).to_numpy()


def _to_list_array(values: np.ndarray, lengths: np.ndarray | list[int]) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.append(0, np.cumsum(lengths)), values)
