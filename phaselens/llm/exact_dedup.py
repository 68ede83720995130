"""Exact deduplication using Grace hash partitioning.

Records are hash-partitioned into buckets. Buckets that fit in memory are deduplicated with an open-addressing hash
table that compares full contents, so hash collisions never cause false matches. Oversized buckets are spilled to
shared storage and recursively repartitioned with a different hash. Rehashing cannot split duplicates of one text,
so they are partially aggregated before each spill, and only one representative (the `leader`) is repartitioned.
"""

import hashlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    expr,
    greatest,
    least,
    length,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from phaselens.llm.batches import map_batches, map_groups, values
from phaselens.llm.corpus import (
    IDENTITY_COLUMNS,
    to_keyed_documents,
    deduplicate_by_decisions,
    spill_to_storage,
)
from phaselens.operators.joins import lookup_join

_BUCKETS_PER_PARTITION = 16
_TOTALS_COLUMNS = ["keep_id", "group_size", "digest"]
_TOTALS_SCHEMA = "keep_id bigint, group_size bigint, digest binary"


@dataclass(frozen=True)
class ExactDedup:
    """Finds documents with identical text. `ignore_case` applies to ASCII letters only.

    A bucket fits in memory if it has at most `table_records` records and `table_bytes` of text, or only one record.
    """

    ignore_case: bool = True
    table_records: int = 512
    table_bytes: int = 32 << 20

    def __post_init__(self) -> None:
        if self.table_records < 2 or self.table_bytes < 1:
            raise ValueError("a table must have room for two records")

    def groups(self, documents: DataFrame) -> DataFrame:
        """Return each row's `keep_id` (the largest id in its group), `group_size`, SHA-256 `digest` and `kept` flag.

        Null and empty texts form one group. Null ids rank below all others. Rows tied for the largest id, such as
        duplicate rows, all count towards the group size and are all marked as kept.
        """
        n_partitions = int(
            documents.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        n_buckets = max(
            _BUCKETS_PER_PARTITION * n_partitions,
            4 * documents.count() // self.table_records,
        )
        # Unicode lowercasing is much faster in Spark than ASCII-only, and coarser initial buckets are harmless.
        hash_input = (
            "binary(lower(string(content) COLLATE UTF8_LCASE))"
            if self.ignore_case
            else "content"
        )
        records = to_keyed_documents(documents).selectExpr(
            "*",
            "doc_id AS keep_id",
            "1L AS group_size",
            f"pmod(xxhash64({hash_input}), {n_buckets}) AS bucket",
        )
        return self._settled(records, IDENTITY_COLUMNS, depth=0).withColumn(
            "kept", expr("doc_id <=> keep_id")
        )

    def drop_copies(self, documents: DataFrame) -> DataFrame:
        """Return the documents marked `kept` by `groups`, keeping one row from each set of duplicate rows."""
        return deduplicate_by_decisions(documents, self.groups(documents))

    def _settled(
        self, records: DataFrame, passthrough: list[str], depth: int
    ) -> DataFrame:
        """Return each record's `passthrough` columns with totals aggregated over all records with the same content."""

        def aggregate_in_memory(df: DataFrame) -> DataFrame:
            return map_groups(
                df,
                "bucket",
                lambda batch: self._merge(batch, passthrough)[0],
                _TOTALS_SCHEMA,
                passthrough,
            )

        oversized_buckets = spill_to_storage(self._overflowing(records))
        n_oversized = oversized_buckets.count()
        if not n_oversized:
            return aggregate_in_memory(records)
        spilled = self._spill(
            lookup_join(records, oversized_buckets, ["bucket"], "inner", n_oversized),
            passthrough,
            depth,
        )
        leaders = spilled.filter("content IS NOT NULL").select(
            col("leader").alias("record"),
            "content",
            "keep_id",
            "group_size",
            expr(
                f"xxhash64(bucket, pmod(xxhash64({depth}, digest), fan_out)) AS bucket"
            ),
        )
        totals = self._settled(leaders, ["record"], depth + 1).withColumnRenamed(
            "record", "leader"
        )
        spilled_results = (
            spilled.select(*passthrough, "leader")
            .join(totals, "leader")
            .select(*passthrough, *_TOTALS_COLUMNS)
        )
        return aggregate_in_memory(
            lookup_join(
                records, oversized_buckets, ["bucket"], "left_anti", n_oversized
            )
        ).union(spilled_results)

    def _overflowing(self, records: DataFrame) -> DataFrame:
        """Return the oversized buckets with the number of sub-buckets and salted slices each one needs."""
        bucket_sizes = records.groupBy("bucket").agg(
            count("*").alias("n"), F.sum(length("content")).alias("bytes")
        )
        record_load = col("n") / self.table_records
        byte_load = col("bytes") / self.table_bytes
        load = greatest(record_load, byte_load)
        n_slices = ceil(greatest(record_load, least(byte_load, col("n") / 4)))
        oversized_buckets = bucket_sizes.filter((load > 1) & (col("n") > 1))
        return oversized_buckets.select(
            "bucket", ceil(4 * load).alias("fan_out"), n_slices.alias("slices")
        )

    def _spill(
        self, records: DataFrame, passthrough: list[str], depth: int
    ) -> DataFrame:
        """Spill the records to storage, each tagged with its `leader`. Content is null for non-leaders."""
        passthrough = [*passthrough, "bucket", "fan_out"]
        schema = f"{_TOTALS_SCHEMA}, leader bigint, content binary"

        def merge_duplicates(batch: pa.RecordBatch) -> list:
            columns, leaders = self._merge(batch, passthrough)
            is_leader = leaders == np.arange(len(batch))
            return [
                *columns,
                batch["record"].take(leaders),
                pc.if_else(is_leader, batch["content"], None),
            ]

        if depth == 0:
            records_with_id = records.withColumn(
                "record", monotonically_increasing_id()
            )
            return spill_to_storage(
                map_batches(records_with_id, merge_duplicates, schema, passthrough)
            )
        # Remaining duplicates come from different batches. Salt each bucket into slices that fit in a hash table.
        salt = pmod(xxhash64("record"), col("slices"))
        salted = records.withColumn("slice", xxhash64("bucket", salt))
        return spill_to_storage(
            map_groups(salted, "slice", merge_duplicates, schema, passthrough)
        )

    def _merge(
        self, batch: pa.RecordBatch, passthrough: list[str]
    ) -> tuple[list, np.ndarray]:
        """Return each record's passthrough columns and group totals, and its content's first index in the batch."""
        contents = [
            content.lower() if self.ignore_case else content
            for content in values(batch["content"])
        ]
        leaders = find_first_occurrences(contents)
        totals = pa.table(
            [leaders, batch["keep_id"], batch["group_size"]], ["leader", "id", "size"]
        )
        totals = totals.group_by("leader", use_threads=False).aggregate(
            [("id", "max"), ("size", "sum")]
        )
        totals = totals.sort_by("leader").combine_chunks().to_batches()[0]
        digests = pa.array(
            hashlib.sha256(contents[leader]).digest()
            for leader in values(totals["leader"])
        )
        group_indices = np.searchsorted(values(totals["leader"]), leaders)
        columns = [
            column.take(group_indices)
            for column in (totals["id_max"], totals["size_sum"], digests)
        ]
        return [*batch.select(passthrough).columns, *columns], leaders


def find_first_occurrences(
    contents: Sequence[bytes],
    hash_of: Callable[[bytes], int] = xxhash.xxh3_64_intdigest,
) -> np.ndarray:
    """Return the index of each value's first occurrence, using a linear-probing hash table at most 50% full."""
    slots: list[int | None] = [None] * (2 * len(contents))
    first_indices = np.empty(len(contents), np.int64)
    for index, content in enumerate(contents):
        slot = hash_of(content) % len(slots)
        while slots[slot] is not None and contents[slots[slot]] != content:
            slot = (slot + 1) % len(slots)
        if slots[slot] is None:
            slots[slot] = index
        first_indices[index] = slots[slot]
    return first_indices
