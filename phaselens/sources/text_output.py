"""Text output writers. Both fail if the output folder already exists."""

from collections.abc import Sequence

from pyspark.sql import DataFrame


def write_lines(df: DataFrame, folder: str) -> None:
    """Write the `line` column in parallel, in no particular order."""
    df.select("line").write.mode("errorifexists").text(folder)


def write_ordered_file(df: DataFrame, sort_cols: Sequence[str], folder: str) -> None:
    """Write the `line` column as one sorted file. Only the sort and the write run in a single task."""
    write_lines(df.repartition(1).sortWithinPartitions(*sort_cols), folder)
