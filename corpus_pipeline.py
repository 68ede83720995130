"""Corpus preprocessing pipeline: toxicity filtering, exact and near deduplication, decontamination and tokenization.

Every stage takes (spark, docs, sf_dir), processes the full output of the previous stage, and reads any additional
tables from the `sf_dir` directory. All stages except the last only filter rows and preserve every column, regardless
of its name or null values. Null text is treated as empty, and all empty texts are duplicates of each other. Texts
are never truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from phaselens.llm.corpus import spill_to_storage
from phaselens.llm.decontamination import Decontamination
from phaselens.llm.exact_dedup import ExactDedup
from phaselens.llm.pieces import encode_documents
from phaselens.llm.simhash import SimHashDedup
from phaselens.llm.tables import read_piece_model, read_table, read_training_labels
from phaselens.llm.toxicity import ToxicityFilter


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents at or above their language's toxicity threshold. Duplicate rows are kept or dropped together."""
    return ToxicityFilter().drop_toxic(docs, read_training_labels(spark, sf_dir))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case. Keep a single row with the largest id per text."""
    return ExactDedup().drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates. Keep a single row with the smallest id per connected component of SimHash matches."""
    return SimHashDedup(shingle_words=3, max_distance=3).drop_copies(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a verbatim or edited benchmark item. Duplicate rows are kept or dropped together."""
    return Decontamination().drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece token ids, verified by round-trip decoding."""
    return encode_documents(docs, read_piece_model())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table `documents`. Each result is written to `spark.checkpoint.dir` and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = spill_to_storage(stage(spark, docs, sf_dir))
    return docs
