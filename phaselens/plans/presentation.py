"""Helpers for consistent output handling across named queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType

from phaselens.functions.phase import join_with_commas
from phaselens.sources import folders


def stringify_arrays(df: DataFrame) -> DataFrame:
    """Convert array columns to comma-separated strings for CSV files and spreadsheets."""
    array_columns = [
        field.name for field in df.schema if isinstance(field.dataType, ArrayType)
    ]
    return df.withColumns({name: join_with_commas(name) for name in array_columns})


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return `output` if provided, otherwise a new unique folder path."""
    return output or folders.unique_folder_path(spark, "output")


def write_and_read_back(df: DataFrame, output: str | None) -> DataFrame:
    """Write the DataFrame as a new Parquet table and read it back."""
    folder = resolve_output_folder(df.sparkSession, output)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folders.escaped(folder))
