"""Materialize intermediate results in the cluster's shared folder so that they survive executor loss."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr

from phaselens.sources import folders

_MIN_PARTITION_BYTES = 1 << 20
_FILE_BYTES_PER_PARTITION = 4 << 20


def materialize(rows: DataFrame) -> DataFrame:
    """Compute the rows once and truncate their lineage with a reliable checkpoint."""
    folders.shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metrics(rows: DataFrame, *aggregates: str) -> tuple:
    """Materialize the rows and return them followed by the value of each SQL aggregate, all in a single pass."""
    observation = Observation()
    metrics = [
        expr(f"{aggregate} AS measure_{index}")
        for index, aggregate in enumerate(aggregates)
    ]
    return materialize(rows.observe(observation, *metrics)), *observation.get.values()


def staged_table(
    rows: DataFrame, partition_by: Sequence[str] = (), folder: str | None = None
) -> DataFrame:
    """Stage the rows as Parquet, so that downstream steps benefit from column and partition pruning.

    Files are written to the shared folder by default. To keep them, pass an unused path as `folder`.
    """
    spark = rows.sparkSession
    path = folder or f"{folders.create_scratch_folder(spark, 'stage')}/rows"
    rows.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(rows.schema).parquet(folders.escaped(path))


def partitions_for(rows: DataFrame) -> int:
    """Return a partition count for shuffles that Spark must not coalesce: the session setting, or fewer for small inputs."""
    spark = rows.sparkSession
    estimated_bytes = int(
        rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    target_partitions = max(
        spark.sparkContext.defaultParallelism, estimated_bytes // _MIN_PARTITION_BYTES
    )
    return min(int(spark.conf.get("spark.sql.shuffle.partitions")), target_partitions)


def partitions_for_files(rows: DataFrame) -> int:
    """Return the `partitions_for` count, scaled up with the source file size even beyond the session setting.

    Use this when rows take many times their compressed size in memory, which Spark cannot estimate.
    """
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    sources = (leaves.apply(index) for index in range(leaves.size()))
    sizes = (
        int(source.stats().sizeInBytes())
        for source in sources
        if source.nodeName() == "LogicalRelation"
    )
    unknown_size = rows.sparkSession._jconf.defaultSizeInBytes()
    return max(
        partitions_for(rows),
        sum(size for size in sizes if size != unknown_size)
        // _FILE_BYTES_PER_PARTITION,
    )
