"""Folder utilities for any Hadoop-compatible file system. Nothing here overwrites or deletes user data."""

import json
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder for intermediate results, which must be accessible to every executor."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="phaselens-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def unique_folder_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique, unused path in the shared folder."""
    return f"{shared_folder(spark).rstrip('/')}/phaselens-{purpose}-{uuid.uuid4().hex}"


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty temporary folder that is deleted when the application exits."""
    folder = unique_folder_path(spark, purpose)
    file_system, path = _locate(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return folder


@contextmanager
def draft_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield an unused, hidden staging path under `parent`. Anything not moved out of it is deleted on exit."""
    staging_root = f"{parent}/.draft-{uuid.uuid4().hex}"
    file_system, path = _locate(spark, staging_root)
    file_system.mkdirs(path)
    try:
        yield f"{staging_root}/rows"
    finally:
        file_system.delete(path, True)


def exists(spark: SparkSession, name: str) -> bool:
    """Return whether the file or folder exists."""
    file_system, path = _locate(spark, name)
    return file_system.exists(path)


def ensure_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder if it does not exist."""
    file_system, path = _locate(spark, folder)
    file_system.mkdirs(path)


def escaped(name: str) -> str:
    """Escape glob metacharacters in a path, since Spark's readers treat every path as a glob pattern."""
    return re.sub(r"([][{}*?\\])", r"\\\1", name)


def matching(spark: SparkSession, folder: str, glob: str) -> list[str]:
    """List the paths under a folder that match a glob pattern."""
    file_system, path = _locate(spark, f"{escaped(folder)}/{glob}")
    return [
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    ]


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder, failing if the target already exists."""
    file_system, source_path = _locate(spark, source)
    _, target_path = _locate(spark, target)
    file_system.mkdirs(target_path.getParent())
    if file_system.exists(target_path) or not file_system.rename(
        source_path, target_path
    ):
        raise OSError(f"cannot move {source} to {target}")


def prepare_for_write(
    spark: SparkSession, folder: str, marker: str = SUCCESS_MARKER
) -> bool:
    """Return whether a folder still needs to be written, and free up its path if so.

    A folder is complete once it contains the marker file. Partial output from an interrupted write
    is moved to a hidden sibling folder that Spark's readers skip.
    """
    if not exists(spark, folder):
        return True
    if exists(spark, f"{folder}/{marker}"):
        return False
    parent, _, name = folder.rpartition("/")
    move(spark, folder, f"{parent}/.unfinished-{name}-{uuid.uuid4().hex}")
    return True


def write_json(spark: SparkSession, name: str, payload: dict) -> None:
    """Write a small JSON file atomically."""
    temp_file = f"{name}.{uuid.uuid4().hex}"
    file_system, path = _locate(spark, temp_file)
    stream = file_system.create(path, False)
    try:
        stream.write(json.dumps(payload).encode())
    finally:
        stream.close()
    move(spark, temp_file, name)


def read_json(spark: SparkSession, name: str) -> dict:
    """Read a file written by `write_json`."""
    file_system, path = _locate(spark, name)
    stream = file_system.open(path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def _locate(spark: SparkSession, name: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(name)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
