"""Named queries that run the corpus operators with their production parameters. Each takes (spark, data_dir)."""

from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, sha2, size, struct

from phaselens.llm.corpus import KEY_COLUMNS, to_keyed_documents
from phaselens.llm.decontamination import Decontamination
from phaselens.llm.exact_dedup import ExactDedup
from phaselens.llm.licenses import scan_licenses
from phaselens.llm.line_dedup import remove_common_lines
from phaselens.llm.pieces import encode_documents
from phaselens.llm.simhash import SimHashDedup
from phaselens.llm.substring_dedup import remove_repeated_words
from phaselens.llm.suffix_dedup import remove_repeated_bytes
from phaselens.llm.tables import (
    is_held_out,
    read_piece_model,
    read_table,
    read_training_labels,
)
from phaselens.llm.toxicity import ToxicityFilter

_SQL_DIR = files("phaselens.llm") / "sql"

# Reference implementations for four of the queries, written as naive DuckDB SQL over a `documents` view.
REPEATED_BYTES_SQL = (_SQL_DIR / "repeated_bytes.sql").read_text()
REPEATED_WORDS_SQL = (_SQL_DIR / "repeated_words.sql").read_text()
EXACT_DUPLICATES_SQL = (_SQL_DIR / "exact_copies.sql").read_text()
COMMON_LINES_SQL = (_SQL_DIR / "common_lines.sql").read_text()


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, then apply a fixed 0.3 threshold and the calibrated per-language threshold."""
    scored_docs = ToxicityFilter().judge(
        read_table(spark, data_dir, "documents"), read_training_labels(spark, data_dir)
    )
    return scored_docs.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= 0.3).cast("int").alias("predicted"),
        col("threshold").alias("language_threshold"),
        "rejected",
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 200-byte substrings and return per-document removal statistics."""
    return remove_repeated_bytes(
        read_table(spark, data_dir, "documents"), length=200
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best license template match, if any, and all licenses detected in it."""
    return scan_licenses(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "inline_outer(slice(matches, 1, 1))",
        "size(matches) AS n_matches",
        "array_join(array_sort(array_distinct(matches.license)), ',') AS licenses",
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster, linking pairs within Hamming distance 3."""
    groups = SimHashDedup(shingle_words=3, max_distance=3).groups(
        read_table(spark, data_dir, "documents")
    )
    return groups.selectExpr(
        "doc_id",
        "lpad(lower(hex(fingerprint)), 16, '0') AS fingerprint",
        "component_id",
    )


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 35-word sequences and return per-document removal statistics."""
    cleaned = remove_repeated_words(
        read_table(spark, data_dir, "documents"), window_words=35
    )
    return cleaned.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode back to the original text."""
    return encode_documents(
        read_table(spark, data_dir, "documents"), read_piece_model()
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring ASCII case, and which document in the group is kept."""
    groups = ExactDedup().groups(read_table(spark, data_dir, "documents"))
    return groups.selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "lower(hex(digest)) AS text_sha256"
    )


def common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more documents and return per-document removal statistics."""
    return remove_common_lines(
        read_table(spark, data_dir, "documents"), min_documents=10, min_length=1
    ).select(
        "doc_id",
        "n_lines",
        size("dropped").cast("bigint").alias("n_dropped"),
        sha2("text", 256).alias("kept_sha256"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of matched benchmark items and best match location."""
    documents = read_table(spark, data_dir, "documents")
    leaks = Decontamination().leaks(documents, read_table(spark, data_dir, "benchmark"))
    best_match = F.max(struct("score", "item_id", "first_word", "n_words"))
    summary = (
        leaks.distinct()
        .groupBy(KEY_COLUMNS)
        .agg(count("*").alias("n_items"), best_match.alias("closest"))
    )
    return (
        to_keyed_documents(documents)
        .join(summary, KEY_COLUMNS, "left")
        .selectExpr(
            "doc_id",
            "n_items IS NOT NULL AS contaminated",
            "coalesce(n_items, 0) AS n_items",
            "closest.*",
        )
    )
