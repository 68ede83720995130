"""File system contention, modeled as a graph of jobs that share phases."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_min, col, when

from phaselens.analysis.jobs import explode_known_jobs
from phaselens.analysis.partners import PartnerGraph
from phaselens.functions import phase
from phaselens.operators.components import connected_components
from phaselens.operators.page_rank import page_rank


def find_contention_groups(phases: DataFrame, min_duration: int = 100_000) -> DataFrame:
    """Find the connected components of jobs linked by a shared active phase of at least `min_duration`.

    Every known job in an active phase is assigned a group, identified by the group's smallest job id.
    """
    # Linking each job to the smallest job id in its phase gives the same components as linking all pairs.
    anchor = when(col("duration") >= min_duration, array_min(phase.known_jobs())).alias(
        "anchor"
    )
    job_phases = explode_known_jobs(phases.filter(phase.is_active()), anchor)
    edges = job_phases.selectExpr("job_id AS a", "coalesce(anchor, job_id) AS b")
    return connected_components(edges).selectExpr(
        "node AS job_id", "component AS group_id", "size AS group_size"
    )


def compute_contention_pagerank(
    phases: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each job's partner count and PageRank `score`, using shared time as the edge weight."""
    graph = PartnerGraph(phases)
    scores = page_rank(
        graph.cliques().selectExpr("jobs AS nodes", "duration AS weight"),
        iterations,
        damping,
    )
    return graph.partner_counts().join(
        scores.withColumnRenamed("node", "job_id"), "job_id"
    )
