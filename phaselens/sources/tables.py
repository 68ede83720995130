"""Readers for the input tables in a data folder. Each is a Parquet file or folder named `<table>.parquet`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from phaselens import schema


def read_phases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored trace as typed phases."""
    return _read_table(spark, data_dir, "phases", schema.PHASE_SCHEMA)


def read_phase_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw trace text, one row per line with its file name and line number."""
    return _read_table(spark, data_dir, "phase_lines", schema.TRACE_LINE_SCHEMA)


def read_phase_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the change feed of late-arriving phases, corrections and deletions for the stored trace."""
    return _read_table(spark, data_dir, "phase_feed", schema.CHANGE_SCHEMA)


def read_batch_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the scheduler log, which may contain duplicate rows for a job."""
    return _read_table(spark, data_dir, "batch_jobs", schema.BATCH_JOB_SCHEMA)


def read_io_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the catalog of access patterns."""
    return _read_table(spark, data_dir, "io_patterns", schema.IO_PATTERN_SCHEMA)


def read_pattern_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the saved searches, each a list of patterns that must all be active in a phase."""
    return _read_table(
        spark, data_dir, "pattern_searches", schema.PATTERN_SEARCH_SCHEMA
    )


def _read_table(
    spark: SparkSession, data_dir: str, table_name: str, table_schema: StructType
) -> DataFrame:
    return spark.read.schema(table_schema).parquet(f"{data_dir}/{table_name}.parquet")
