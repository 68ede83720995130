"""Streaming sources: files arriving in a folder, or a replay of a stored table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from phaselens.sources import folders
from phaselens.sources.trace_text import with_file_metadata
from phaselens.streaming.job import StreamJob


def watch_folder(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream rows from Parquet files arriving in `folder` or its subfolders."""
    return _stream_reader(spark, files_per_batch).schema(schema).parquet(folder)


def watch_trace_files(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from completed trace files arriving in `folder` or its subfolders, for `TraceFileIngest`."""
    return with_file_metadata(_stream_reader(spark, files_per_batch).text(folder))


def replay(df: DataFrame, job: StreamJob, n_batches: int = 3) -> DataFrame:
    """Replay a stored table through a new streaming job and return the job's result.

    Rows are assigned to batches round-robin to simulate late, out-of-order data. The job
    stops after each batch and resumes from its checkpoint for the next.
    """
    spark = df.sparkSession
    if folders.exists(spark, job.folder):
        raise FileExistsError(f"a replay needs a new folder, but {job.folder} exists")
    input_df = df.select(*job.reads)
    staging_dir = f"{folders.create_scratch_folder(spark, 'replay')}/rows"
    input_dir = folders.create_scratch_folder(spark, "inbox")
    batched_df = input_df.withColumn(
        "delivery", monotonically_increasing_id() % n_batches
    )
    batched_df.write.partitionBy("delivery").parquet(staging_dir)
    for batch_index, batch_dir in enumerate(
        folders.matching(spark, staging_dir, "delivery=*")
    ):
        folders.move(spark, batch_dir, f"{input_dir}/{batch_index}")
        job.start(watch_folder(spark, input_dir, input_df.schema)).awaitTermination()
    return job.result()


def _stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream.option("recursiveFileLookup", True)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )
