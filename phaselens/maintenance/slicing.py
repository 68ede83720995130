"""Splitting of trace text into consecutive slices of a target size."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import count, min_by, octet_length, when

from phaselens.operators.running import with_running_aggregates
from phaselens.schema import ORIGIN_SCHEMA, PHASE_KEY
from phaselens.sources import folders, trace_text

_SORT_COLUMNS = [*PHASE_KEY, *ORIGIN_SCHEMA.names]


def write_slices(lines: DataFrame, folder: str, slice_bytes: int) -> DataFrame:
    """Write the well-formed lines in time order to `slice=N` partitions of a new folder, and return per-slice statistics.

    Each line is assigned to a slice by its starting byte offset. A slice may span several files, ordered
    by name, so even multi-gigabyte slices are written in parallel. Malformed lines are quarantined in the
    `_set_aside` table and counted in `_summary.json`.
    """
    spark = lines.sparkSession
    if slice_bytes < 1:
        raise ValueError("the size of a slice must be positive")
    if folders.exists(spark, folder):
        raise FileExistsError(f"refusing to overwrite {folder}")
    classified = trace_text.classify_lines(lines).filter(
        trace_text.is_well_formed() | trace_text.is_malformed()
    )
    line_bytes = when(
        trace_text.is_well_formed(), octet_length("line").cast("bigint") + 1
    )
    with_offsets = with_running_aggregates(
        trace_text.with_fields(classified, PHASE_KEY).withColumn("size", line_bytes),
        {"size": "sum"},
        _SORT_COLUMNS,
    )
    sliced = with_offsets.filter(trace_text.is_well_formed()).selectExpr(
        "*", f"size_before div {slice_bytes:d} AS slice"
    )
    sliced.sortWithinPartitions("slice", "size_before").select(
        "slice", "line"
    ).write.partitionBy("slice").text(folder)

    observation = Observation()
    rejected = trace_text.rejected_lines(with_offsets).observe(
        observation, count("*").alias("n_malformed")
    )
    rejected.write.parquet(f"{folder}/_set_aside")
    folders.write_json(spark, f"{folder}/_summary.json", observation.get)
    return sliced.groupBy("slice").agg(
        count("*").alias("n_phases"),
        F.sum("size").alias("n_bytes"),
        F.min("start_us").alias("first_start_us"),
        F.max("start_us").alias("last_start_us"),
        *(
            min_by(name, "size_before").alias(f"first_{name}")
            for name in ORIGIN_SCHEMA.names
        ),
    )
