"""Read trace text files and parse their lines into typed phases and rejected lines."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    monotonically_increasing_id,
)

from phaselens.functions.trace_line import (
    MALFORMED,
    WELL_FORMED,
    classify_line,
    typed_field,
)
from phaselens.operators.joins import lookup_join
from phaselens.operators.staging import staged_table
from phaselens.schema import ORIGIN_SCHEMA, PHASE_SCHEMA, TRACE_LINE_SCHEMA


class MalformedTraceError(ValueError):
    """Raised in strict mode when a line cannot be parsed as a phase."""


def read_trace_files(
    spark: SparkSession, paths: str | Sequence[str], numbered: bool = True
) -> DataFrame:
    """Read plain or compressed trace files as (file_name, line_no, line).

    `file_name` is the full path, to distinguish files with the same name in different folders.
    Numbering lines that are read in parallel requires staging a compressed copy of the text. Jobs
    that accept a null `line_no` can skip the copy by passing `numbered=False`.
    """
    lines = with_file_metadata(
        spark.read.text(paths if isinstance(paths, str) else list(paths))
    )
    return (
        number_lines(lines)
        if numbered
        else lines.selectExpr("file_name", "bigint(null) AS line_no", "line")
    )


def with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Return each row of Spark's text source as `line`, with its `file_name` and its file `block` start offset."""
    return text_df.selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS block",
        "value AS line",
    )


def number_lines(df: DataFrame) -> DataFrame:
    """Add line numbers to the output of `with_file_metadata`, which must hold whole files, still in read order."""
    lines = staged_table(df.withColumn("serial", monotonically_increasing_id()))
    blocks = lines.groupBy("file_name", "block").agg(
        count("*").alias("n_lines"), F.max("serial").alias("last")
    )
    cumulative_lines = F.sum("n_lines").over(
        Window.partitionBy("file_name").orderBy("block")
    )
    offsets = blocks.select(
        "file_name", "block", (cumulative_lines - col("last")).alias("shift")
    )
    return lookup_join(lines, offsets, ["file_name", "block"]).selectExpr(
        "file_name", "serial + shift AS line_no", "line"
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add a `kind` column that classifies each line."""
    # Spark would inline a plain expression into every filter on it. A generator's output is computed once.
    return lines.select("*", explode(array(classify_line())).alias("kind"))


def is_well_formed() -> Column:
    """Return a predicate for classified lines that parse as phases."""
    return col("kind") == WELL_FORMED


def is_malformed() -> Column:
    """Return a predicate for classified lines that fail to parse. Blank lines and headers are not malformed."""
    return col("kind").isin(*MALFORMED)


def with_fields(classified: DataFrame, names: Sequence[str]) -> DataFrame:
    """Add the named fields as typed columns, which are null unless the line is well-formed."""
    return classified.select(
        "*",
        *(
            typed_field(name, f"if(kind = '{WELL_FORMED}', line, null)")
            for name in names
        ),
    )


def typed_phases(classified: DataFrame) -> DataFrame:
    """Return the source location and the nine typed columns of every well-formed line."""
    return classified.filter(is_well_formed()).select(
        *ORIGIN_SCHEMA.names, *map(typed_field, PHASE_SCHEMA.names)
    )


def rejected_lines(classified: DataFrame) -> DataFrame:
    """Return the source location, text and rejection `reason` of every malformed line."""
    return classified.filter(is_malformed()).selectExpr(
        *TRACE_LINE_SCHEMA.names, "kind AS reason"
    )


def parse_phases(lines: DataFrame) -> DataFrame:
    """Parse trace lines into phases, skipping blank lines, malformed lines and headers at any position."""
    return typed_phases(classify_lines(lines))


def require_well_formed(classified: DataFrame) -> None:
    """Raise `MalformedTraceError` for the first malformed line, if any."""
    fail_on_rejected(rejected_lines(classified))


def fail_on_rejected(rejected: DataFrame) -> None:
    """Raise `MalformedTraceError` for the first rejected line, if any."""
    first = rejected.orderBy(*ORIGIN_SCHEMA.names).first()
    if first is not None:
        location = (
            first.file_name
            if first.line_no is None
            else f"{first.file_name}, line {first.line_no}"
        )
        raise MalformedTraceError(f"{location}: {first.reason}: {first.line!r}")
