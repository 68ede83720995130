"""Connected components by iterative graph contraction.

Each node merges into the first of its neighbours, including itself, in a pseudo-random order. The graph
shrinks by a constant factor in expectation regardless of topology, so even a long chain takes a logarithmic
number of iterations (Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from phaselens.operators.joins import lookup_join
from phaselens.operators.staging import materialize_with_metrics


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in the undirected edges (a, b) with its `component` (smallest node id) and component `size`.

    A self-loop only adds its node to the graph.
    """
    contractions = []
    edges, n_edges = materialize_with_metrics(_normalize_edges(edges), "count(*)")
    while n_edges or not contractions:
        # Use each seed for two consecutive iterations, so a star graph contracts to the leader chosen by its centre.
        leaders, n_nodes = materialize_with_metrics(
            _elect_leaders(edges, seed=len(contractions) // 2), "count(*)"
        )
        contractions.append((leaders, n_nodes))
        for endpoint in ("a", "b"):
            edges = lookup_join(
                edges.withColumnRenamed(endpoint, "node"),
                leaders,
                ["node"],
                table_rows=n_nodes,
            )
            edges = edges.drop("node").withColumnRenamed("leader", endpoint)
        edges, n_edges = materialize_with_metrics(
            _normalize_edges(edges.filter("a != b")), "count(*)"
        )

    labels, n_labels = contractions.pop()
    for leaders, n_nodes in reversed(contractions):
        joined = lookup_join(
            leaders, labels.toDF("leader", "final"), ["leader"], "left", n_labels
        )
        labels = joined.selectExpr("node", "coalesce(final, leader) AS leader")
        n_labels = n_nodes
    labels, n_labels = materialize_with_metrics(labels, "count(*)")
    components = labels.groupBy("leader").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return lookup_join(labels, components, ["leader"], table_rows=n_labels).drop(
        "leader"
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    candidates = edges.selectExpr(
        "explode(array(a, b)) AS node",
        f"if(xxhash64({seed}, a) < xxhash64({seed}, b), a, b) AS leader",
    )
    return candidates.groupBy("node").agg(
        expr(f"min_by(leader, xxhash64({seed}, leader)) AS leader")
    )
