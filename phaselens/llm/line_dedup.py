"""Incremental line-level deduplication across documents, with support for inserts and deletes.

An exact reference count table tracks how many documents contain each line. Sharded cuckoo filters hold the lines
whose count has reached the threshold. A line is added to its filter when inserts raise its count to the threshold,
and removed when deletes take it back below. Cleaning probes the filters and verifies only the hits against the counts.

An update looks up the counts of the affected lines. It writes only the deltas and the filters, which take a few
bytes per common line.
"""

from dataclasses import dataclass, replace
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    expr,
    lit,
    pmod,
    size,
    sort_array,
)

from phaselens.llm.batches import explode_rows, map_rows
from phaselens.llm.corpus import (
    IDENTITY_COLUMNS,
    KEY_COLUMNS,
    join_findings,
    to_keyed_documents,
    select_and_cast,
    spill_to_storage,
)
from phaselens.llm.cuckoo import BUCKET_SLOTS, CuckooFilter, might_contain
from phaselens.llm.reference_counts import ReferenceCounts, Segment, sum_counts
from phaselens.operators.joins import chained_lookup_join, lookup_join
from phaselens.sources import folders
from phaselens.sources.versioned import Versions, empty_dataframe

_LINE_HASH_COLUMNS = ["high", "low"]
"""The two 64-bit halves of a normalized line's 128-bit hash."""

_COUNT_SCHEMAS = {
    "members": "doc_id bigint, id_key bigint, text_key int, high array<bigint>, low array<bigint>, n bigint",
    "counts": "high bigint, low bigint, n bigint",
}
_FILTERS_SCHEMA = "shard bigint, slots array<smallint>"
_SETTING_NAMES = ("min_documents", "min_length", "n_shards")
_SHARDS_PER_PARTITION = 4


class _IndexVersionStore(Versions):
    marker = "_manifest.json"


@dataclass(frozen=True)
class LineIndex:
    """An immutable index of the lines in a set of documents. Updates return a new index and leave the old one usable.

    Texts are split on line feeds. Lines are normalized by stripping ASCII whitespace and lowercasing A-Z. A normalized
    line is *common* if it has at least `min_length` code points and appears in at least `min_documents` documents.
    """

    members: ReferenceCounts
    counts: ReferenceCounts
    filters: DataFrame
    min_documents: int
    min_length: int
    n_shards: int

    @classmethod
    def empty(
        cls,
        spark: SparkSession,
        min_documents: int = 10,
        min_length: int = 1,
        n_shards: int = 0,
    ) -> Self:
        """Create an empty index.

        A task holds one shard's common lines in memory. `n_shards` defaults to four per shuffle partition.
        """
        if min_documents < 1:
            raise ValueError("a common line must be in at least one document")
        n_shards = n_shards or _SHARDS_PER_PARTITION * int(
            spark.conf.get("spark.sql.shuffle.partitions")
        )
        ref_counts = (
            ReferenceCounts(spark, schema) for schema in _COUNT_SCHEMAS.values()
        )
        return cls(
            *ref_counts,
            empty_dataframe(spark, _FILTERS_SCHEMA),
            min_documents,
            min_length,
            n_shards,
        )

    @classmethod
    def load(
        cls, spark: SparkSession, index_dir: str, version: int | None = None
    ) -> Self:
        """Load a version written by `save`, defaulting to the latest. Versions are numbered from 0."""
        store = _IndexVersionStore(spark, index_dir, _FILTERS_SCHEMA)
        n_versions = store.next_version()
        version = n_versions - 1 if version is None else version
        if not 0 <= version < n_versions:
            raise FileNotFoundError(
                f"{index_dir} holds {n_versions} versions of a line index"
            )
        manifest = folders.read_json(spark, f"{store.path(version)}/{store.marker}")
        ref_counts = (
            ReferenceCounts.load(spark, schema, index_dir, manifest[name])
            for name, schema in _COUNT_SCHEMAS.items()
        )
        filters = spark.read.schema(_FILTERS_SCHEMA).parquet(
            folders.escaped(f"{store.path(version)}/filters")
        )
        return cls(*ref_counts, filters, *(manifest[name] for name in _SETTING_NAMES))

    def save(self, index_dir: str) -> Self:
        """Save the index as the next version in `index_dir` and return it reloaded from storage.

        Versions reference data from earlier versions, so the directory must be kept intact. The manifest is written
        last, so an interrupted write leaves the previous version as the latest.
        """
        spark = self.filters.sparkSession
        store = _IndexVersionStore(spark, index_dir, _FILTERS_SCHEMA)
        path = store.path(store.next_version())
        folders.prepare_for_write(spark, path, store.marker)
        self.filters.write.parquet(f"{path}/filters")
        relative_path = path.removeprefix(f"{index_dir}/")
        manifest = {
            name: getattr(self, name).save(index_dir, f"{relative_path}/{name}")
            for name in _COUNT_SCHEMAS
        }
        manifest |= {name: getattr(self, name) for name in _SETTING_NAMES}
        folders.write_json(spark, f"{path}/{store.marker}", manifest)
        return self.load(spark, index_dir)

    def insert(self, documents: DataFrame) -> Self:
        """Return a new index with the documents added. Duplicate rows count once, so inserts are idempotent."""
        get_hashes = partial(_get_distinct_line_hashes, min_length=self.min_length)
        hashed_docs = map_rows(
            to_keyed_documents(documents),
            get_hashes,
            "high array<bigint>, low array<bigint>",
            IDENTITY_COLUMNS,
        )
        new_docs = Segment.of(
            hashed_docs.dropDuplicates(KEY_COLUMNS).withColumn("n", expr("1L"))
        )
        if self.members.segments:
            new_docs = Segment.of(
                new_docs.rows.join(
                    self.members.among(new_docs, KEY_COLUMNS), KEY_COLUMNS, "left_anti"
                )
            )
        return self._recounted(new_docs)

    def delete(self, doc_ids: DataFrame) -> Self:
        """Return a new index without the given `doc_id` values. Unknown, null and duplicate ids are tolerated."""
        deleted_docs = self.members.among(
            Segment.of(select_and_cast(doc_ids, doc_id="bigint").distinct()), ["doc_id"]
        )
        return self._recounted(Segment.of(deleted_docs.withColumn("n", -col("n"))))

    def clean(self, documents: DataFrame) -> DataFrame:
        """Remove all common lines from every document, whether or not the document is indexed.

        Returns `doc_id`, `n_lines`, the `dropped` line numbers and the remaining `text` for each row. A null or empty
        text counts as one empty line.
        """
        n_buckets = (
            self.filters.agg(coalesce(F.sum(size("slots")), lit(0))).first()[0]
            // BUCKET_SLOTS
        )

        def probe_filters(lines: DataFrame) -> DataFrame:
            joined = lookup_join(
                self._sharded(lines), self.filters, ["shard"], table_rows=n_buckets
            )
            return joined.filter(might_contain("slots", "low")).select(lines.columns)

        keyed_docs = to_keyed_documents(documents)
        get_hashes = partial(_get_numbered_line_hashes, min_length=self.min_length)
        lines = explode_rows(
            keyed_docs.drop("doc_id"),
            get_hashes,
            "number int, high bigint, low bigint",
            KEY_COLUMNS,
        )
        common_lines = (
            self.counts.totals(probe_filters)
            .filter(col("n") >= self.min_documents)
            .select(_LINE_HASH_COLUMNS)
        )
        matches = chained_lookup_join(
            probe_filters(lines),
            common_lines,
            _LINE_HASH_COLUMNS,
            "left_semi",
            n_buckets * BUCKET_SLOTS,
        )
        annotated = join_findings(
            keyed_docs,
            matches.groupBy(KEY_COLUMNS).agg(
                sort_array(collect_set("number")).alias("dropped")
            ),
        )
        schema = "n_lines bigint, dropped array<int>, text binary"
        cleaned = map_rows(
            annotated.select("doc_id", "content", "dropped"),
            _drop_lines,
            schema,
            ["doc_id"],
        )
        return cleaned.withColumn("text", col("text").cast("string"))

    def _recounted(self, changed_docs: Segment) -> Self:
        """Return a new index with document inserts (`n` = 1) or deletes (`n` = -1) applied."""
        deltas = Segment.of(
            sum_counts(
                changed_docs.rows.selectExpr("inline(arrays_zip(high, low))", "n")
            )
        )
        counts = self.counts.plus(deltas)
        updates = deltas.rows.join(
            self.counts.among(deltas, _LINE_HASH_COLUMNS).withColumnRenamed(
                "n", "before"
            ),
            _LINE_HASH_COLUMNS,
            "left",
        )
        previous_count = coalesce("before", lit(0))
        updates = updates.withColumn(
            "enters", previous_count + col("n") >= self.min_documents
        )
        filter_updates = updates.filter(
            col("enters") != (previous_count >= self.min_documents)
        )
        filters = _update_filters(self.filters, self._sharded(filter_updates))
        return replace(
            self,
            members=self.members.plus(changed_docs),
            counts=counts,
            filters=self._enlarged(filters, counts),
        )

    def _enlarged(self, filters: DataFrame, counts: ReferenceCounts) -> DataFrame:
        """Rebuild any filters that overflowed, using the line counts of their shards."""
        full_shards = filters.filter("slots IS NULL").select("shard")
        n_full = full_shards.count()
        if not n_full:
            return filters
        line_counts = counts.totals(
            lambda df: lookup_join(
                self._sharded(df), full_shards, ["shard"], "left_semi", n_full
            )
        )
        common_lines = line_counts.filter(col("n") >= self.min_documents).withColumn(
            "enters", lit(True)
        )
        return filters.dropna().union(
            _update_filters(
                empty_dataframe(filters.sparkSession, _FILTERS_SCHEMA), common_lines
            )
        )

    def _sharded(self, lines: DataFrame) -> DataFrame:
        return lines.withColumn("shard", pmod("high", lit(self.n_shards)))


def remove_common_lines(
    documents: DataFrame, min_documents: int = 10, min_length: int = 1
) -> DataFrame:
    """Index the documents and remove their common lines. See `LineIndex.insert` and `LineIndex.clean`."""
    return (
        LineIndex.empty(documents.sparkSession, min_documents, min_length)
        .insert(documents)
        .clean(documents)
    )


def _update_filters(filters: DataFrame, updates: DataFrame) -> DataFrame:
    """Insert each line into its shard's filter if `enters` is true, and delete it otherwise.

    A filter that overflows is returned with null `slots`.
    """
    shards = (
        updates.select("shard", "low", "enters")
        .groupBy("shard")
        .cogroup(filters.groupBy("shard"))
    )
    return spill_to_storage(shards.applyInArrow(_update_shard_filter, _FILTERS_SCHEMA))


def _update_shard_filter(shard: tuple, lines: pa.Table, stored: pa.Table) -> pa.Table:
    hashes = lines["low"].to_numpy()
    is_insert = lines["enters"].to_numpy()
    if len(stored):
        cuckoo_filter = CuckooFilter(stored["slots"][0].as_py())
        for hash_value in hashes[~is_insert].tolist():
            cuckoo_filter.delete(hash_value)
        slots = (
            cuckoo_filter.slots
            if all(map(cuckoo_filter.insert, hashes[is_insert].tolist()))
            else None
        )
    else:
        slots = CuckooFilter.of(hashes.tolist()).slots
    return pa.table(
        {"shard": [shard[0].as_py()], "slots": pa.array([slots], pa.list_(pa.int16()))}
    )


def _hash_lines(content: bytes, min_length: int) -> dict[int, bytes]:
    """Return the hash of each normalized line with at least `min_length` code points, keyed by line number.

    A code point takes at most four bytes, so long lines pass the length check without being decoded.
    """
    return {
        line_number: xxhash.xxh3_128_digest(line)
        for line_number, line in enumerate(
            map(bytes.strip, content.lower().split(b"\n"))
        )
        if len(line) >= 4 * min_length
        or len(line.decode(errors="replace")) >= min_length
    }


def _get_numbered_line_hashes(content: bytes, min_length: int) -> tuple:
    digests = _hash_lines(content, min_length)
    hash_halves = np.frombuffer(b"".join(digests.values()), "<i8")
    return list(digests), hash_halves[::2], hash_halves[1::2]


def _get_distinct_line_hashes(content: bytes, min_length: int) -> tuple:
    hash_halves = np.frombuffer(
        b"".join(set(_hash_lines(content, min_length).values())), "<i8"
    )
    return hash_halves[::2], hash_halves[1::2]


def _drop_lines(content: bytes, dropped: np.ndarray) -> tuple:
    lines = content.split(b"\n")
    dropped_indices = set(dropped.tolist())
    return (
        len(lines),
        dropped,
        b"\n".join([line for i, line in enumerate(lines) if i not in dropped_indices]),
    )
