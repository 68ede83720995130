"""Ingestion, validation and deduplication of raw trace text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct, when

from phaselens.functions.trace_line import typed_field
from phaselens.operators.joins import lookup_join
from phaselens.operators.staging import staged_table
from phaselens.schema import (
    LOADED_PHASE_SCHEMA,
    ORIGIN_SCHEMA,
    PHASE_SCHEMA,
    PHASE_KEY,
    REJECTED_LINE_SCHEMA,
)
from phaselens.sources import trace_text
from phaselens.sources.text_output import write_lines
from phaselens.sources.versioned import VersionedTable, write_tables


class TraceStore:
    """A folder with a table of typed `phases` and a `quarantine` of malformed lines, both with source file and line."""

    def __init__(self, spark: SparkSession, folder: str):
        self.phases = VersionedTable(spark, f"{folder}/phases", LOADED_PHASE_SCHEMA)
        self.quarantine = VersionedTable(
            spark, f"{folder}/quarantine", REJECTED_LINE_SCHEMA
        )

    def load(self, lines: DataFrame, strict: bool = False) -> None:
        """Append the lines that are not stored yet, keyed by file name and line number.

        Loads are idempotent: reloading a file adds only its new lines, if any, and an interrupted
        load is completed by retrying it. With `strict`, a malformed line fails the load
        before anything is written.
        """
        if strict:
            trace_text.require_well_formed(trace_text.classify_lines(lines))
        version = (
            max([*self.phases.versions(), *self.quarantine.versions()], default=-1) + 1
        )
        self.write(version, self._unseen(lines) if version else lines)

    def write(self, version: int, lines: DataFrame) -> None:
        """Write the lines as one version of both tables, scanning the input once."""
        classified = trace_text.classify_lines(lines).filter(
            trace_text.is_well_formed() | trace_text.is_malformed()
        )
        is_rejected = trace_text.is_malformed()
        parsed = trace_text.with_fields(classified, PHASE_SCHEMA.names).select(
            *LOADED_PHASE_SCHEMA.names,
            when(is_rejected, col("line")).alias("line"),
            when(is_rejected, col("kind")).alias("reason"),
            when(is_rejected, "quarantine").otherwise("phases").alias("destination"),
        )
        write_tables(
            {"phases": self.phases, "quarantine": self.quarantine}, version, parsed
        )

    def _unseen(self, lines: DataFrame) -> DataFrame:
        stored_keys = (
            self.phases.read()
            .select(ORIGIN_SCHEMA.names)
            .union(self.quarantine.read().select(ORIGIN_SCHEMA.names))
        )
        already_loaded = lookup_join(
            stored_keys, lines.select("file_name").distinct(), ["file_name"], "semi"
        )
        # Skip the anti join and its shuffle in the common case where all files are new.
        return (
            lines
            if already_loaded.isEmpty()
            else lines.join(already_loaded, ORIGIN_SCHEMA.names, "anti")
        )


def deduplicate_slices(lines: DataFrame) -> DataFrame:
    """Deduplicate overlapping trace files on (start_us, end_us), keeping the first line by file name and line number.

    `copies` counts the lines with that key. `conflict` is true if any two of them differ in duration,
    patterns or jobs. Values are compared after parsing, so formatting differences are not conflicts.
    """
    content = struct(*map(typed_field, ("duration", "patterns", "jobs"))).alias(
        "content"
    )
    valid_lines = trace_text.classify_lines(lines).filter(trace_text.is_well_formed())
    parsed = valid_lines.select(
        *map(typed_field, PHASE_KEY),
        content,
        struct(*ORIGIN_SCHEMA.names, "line").alias("source"),
    )
    deduplicated = parsed.groupBy(*PHASE_KEY).agg(
        F.min("source").alias("kept"),
        count("*").alias("copies"),
        expr("min(content) != max(content) AS conflict"),
    )
    return deduplicated.select(
        *PHASE_KEY, "kept.*", typed_field("duration", "kept.line"), "copies", "conflict"
    )


def write_combined_trace(lines: DataFrame, folder: str) -> DataFrame:
    """Write the output of `deduplicate_slices` as trace text, and return the lineage of each line."""
    deduplicated = staged_table(deduplicate_slices(lines))
    write_lines(deduplicated, folder)
    return deduplicated.select(
        *PHASE_KEY, *ORIGIN_SCHEMA.names, "duration", "copies", "conflict"
    )
