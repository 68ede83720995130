"""Readers for the corpus query inputs: the `documents`, `labels` and `benchmark` tables, and the tokenizer model."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from phaselens.llm.piece_model import PieceModel

PIECE_MODEL_FILENAME = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read all columns of the Parquet file or directory `<table>.parquet`."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def is_held_out() -> Column:
    """Return a predicate on `doc_id` that selects the 25% of documents whose labels are held out for evaluation."""
    return crc32(col("doc_id").cast("string")) % 4 == 2


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the holdout set."""
    return read_table(spark, data_dir, "labels").filter(~is_held_out())


def read_piece_model(
    model_dir: str | None = None, filename: str = PIECE_MODEL_FILENAME
) -> PieceModel:
    """Load a SentencePiece model from `model_dir`, which defaults to the `TOKENIZER_DIR` environment variable."""
    return PieceModel(os.path.join(model_dir or os.environ["TOKENIZER_DIR"], filename))
