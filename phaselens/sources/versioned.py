"""Parquet tables stored as a sequence of immutable, numbered versions.

Readers see only committed versions, and writing a version is idempotent. A job that uses its
batch id as the version can therefore be interrupted at any point and safely rerun. Each table
must have one writer at a time, and its versions are numbered from 0 without gaps.
"""

from bisect import bisect_left
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from phaselens.sources import folders


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame with the given schema. The always-false filter lets Spark optimize it away."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(0)
        .select(lit(None).cast(struct_type).alias("row"))
        .select("row.*")
        .filter("false")
    )


class Versions:
    """The `version=N` subfolders of a table folder. A version is committed once it contains the `marker` file."""

    marker = folders.SUCCESS_MARKER

    def __init__(self, spark: SparkSession, folder: str, schema: StructType | str):
        self.spark = spark
        self.folder = folder
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def path(self, version: int) -> str:
        """Return the folder path of a version."""
        return f"{self.folder}/version={version}"

    def next_version(self) -> int:
        """Return the first uncommitted version, using binary search to avoid listing old versions."""

        def is_missing(version: int) -> bool:
            return not folders.exists(self.spark, f"{self.path(version)}/{self.marker}")

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(upper_bound), True, lo=upper_bound // 2, key=is_missing
        )

    def _read_folders(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return empty_dataframe(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*map(folders.escaped, paths))


class VersionedTable(Versions):
    """A table in which each version holds either appended rows or a full snapshot."""

    def versions(self) -> list[int]:
        """List all committed versions in ascending order."""
        markers = folders.matching(self.spark, self.folder, f"version=*/{self.marker}")
        return sorted(
            int(marker.split("/")[-2].removeprefix("version=")) for marker in markers
        )

    def write(self, version: int, rows: DataFrame) -> None:
        """Write a version unless it is already committed."""
        if folders.prepare_for_write(self.spark, self.path(version)):
            writer = rows.select(self.schema.names).write
            writer.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
            ).parquet(self.path(version))

    def append(self, rows: DataFrame) -> int:
        """Write the next version and return its number."""
        version = self.next_version()
        self.write(version, rows)
        return version

    def read(self) -> DataFrame:
        """Read the rows of all committed versions."""
        return self._read_folders([self.path(version) for version in self.versions()])

    def latest(self, before: int | None = None) -> DataFrame:
        """Read the latest version, or the one preceding `before`. The result is empty if there is none yet."""
        before = self.next_version() if before is None else before
        return self._read_folders([self.path(before - 1)] if before else [])


def write_tables(
    tables: Mapping[str, VersionedTable], version: int, rows: DataFrame
) -> None:
    """Write a version of several tables in one pass. The `destination` column holds each row's key in `tables`."""
    spark = rows.sparkSession
    pending = {
        name: table
        for name, table in tables.items()
        if folders.prepare_for_write(spark, table.path(version))
    }
    if not pending:
        return
    with folders.draft_folder(
        spark, next(iter(pending.values())).folder
    ) as staging_path:
        rows.write.partitionBy("destination").parquet(staging_path)
        for name, table in pending.items():
            folders.write_json(
                spark, f"{staging_path}/destination={name}/{table.marker}", {}
            )
            folders.move(
                spark, f"{staging_path}/destination={name}", table.path(version)
            )
