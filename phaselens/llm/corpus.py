"""Helpers for normalising input documents, staging per-document results and joining them back."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, lit, xxhash64

from phaselens.operators.joins import lookup_join
from phaselens.operators.staging import staged_table

KEY_COLUMNS = ["id_key", "text_key"]
"""Non-null composite document key. A 32-bit text hash distinguishes documents that share an id."""

IDENTITY_COLUMNS = ["doc_id", *KEY_COLUMNS]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def select_and_cast(df: DataFrame, **dtypes: str) -> DataFrame:
    """Select the named columns and cast them to the given types."""
    return _rename_by_position(df).select(
        *(
            _positional_column(df, name).cast(dtype).alias(name)
            for name, dtype in dtypes.items()
        )
    )


def to_keyed_documents(documents: DataFrame, *extra_cols: str) -> DataFrame:
    """Select `IDENTITY_COLUMNS`, `extra_cols` as strings (null if missing) and the UTF-8 text as `content`."""
    extra_exprs = {
        name: (
            _positional_column(documents, name)
            if name in documents.columns
            else lit(None)
        )
        for name in extra_cols
    }
    return _rename_by_position(documents).select(
        _doc_id(documents).alias("doc_id"),
        *_key_columns(documents),
        *(column.cast("string").alias(name) for name, column in extra_exprs.items()),
        _content(documents).alias("content"),
    )


def spill_to_storage(df: DataFrame) -> DataFrame:
    """Stage the DataFrame in shared storage and immediately clean up its upstream shuffle files."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return staged_table(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def join_findings(
    df: DataFrame, findings: DataFrame, join_keys: Sequence[str] = KEY_COLUMNS
) -> DataFrame:
    """Left-join the array columns of `findings`, which must be unique per key. Unmatched rows get empty arrays."""
    # Staging reduces this to a join of two plain shuffles, the only plan for which Spark splits skewed partitions.
    joined = df.join(spill_to_storage(findings).hint("merge"), list(join_keys), "left")
    return joined.withColumns(
        {
            name: coalesce(name, array())
            for name in findings.columns
            if name not in join_keys
        }
    )


def drop_rejected(documents: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join the documents against `rejected` on `KEY_COLUMNS`, preserving all input columns."""
    return _restore_columns(_join_on_keys(documents, rejected, "left_anti"), documents)


def deduplicate_by_decisions(documents: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the documents marked `kept` in `decisions`, keeping one row from each set of duplicate rows."""
    key_stats = decisions.groupBy(KEY_COLUMNS).agg(
        F.max("kept").alias("kept"), count("*").alias("n_rows")
    )
    flagged_keys = spill_to_storage(key_stats.filter("NOT kept OR n_rows > 1"))
    unique_docs = drop_rejected(documents, flagged_keys)
    duplicate_keys = flagged_keys.filter("kept")
    if duplicate_keys.isEmpty():
        return unique_docs
    return unique_docs.union(
        _restore_columns(
            _join_on_keys(documents, duplicate_keys, "left_semi").dropDuplicates(
                KEY_COLUMNS
            ),
            documents,
        )
    )


def _join_on_keys(documents: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    keys = spill_to_storage(keys.select(KEY_COLUMNS).distinct())
    return lookup_join(
        _rename_by_position(documents).select("*", *_key_columns(documents)),
        keys,
        KEY_COLUMNS,
        how,
        keys.count(),
    )


def _restore_columns(df: DataFrame, documents: DataFrame) -> DataFrame:
    return df.drop(*KEY_COLUMNS).toDF(*documents.columns)


def _rename_by_position(df: DataFrame) -> DataFrame:
    """Rename columns by position to avoid collisions with caller-supplied column names."""
    return df.toDF(*(f"column_{position}" for position in range(len(df.columns))))


def _positional_column(df: DataFrame, name: str) -> Column:
    if name not in df.columns:
        raise ValueError(f"expected a column {name} among {df.columns}")
    return col(f"column_{df.columns.index(name)}")


def _doc_id(documents: DataFrame) -> Column:
    return _positional_column(documents, "doc_id").cast("bigint")


def _content(documents: DataFrame) -> Column:
    return coalesce(_positional_column(documents, "text").cast("string"), lit("")).cast(
        "binary"
    )


def _key_columns(documents: DataFrame) -> list[Column]:
    content = _content(documents)
    return [
        coalesce(_doc_id(documents), xxhash64(content)).alias("id_key"),
        F.hash(content).alias("text_key"),
    ]
