"""Test the line index against in-memory line counts, using synthetic documents."""

import random
from collections import Counter
from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from phaselens.llm.cuckoo import CuckooFilter, might_contain
from phaselens.llm.line_dedup import LineIndex, remove_common_lines
from phaselens.llm.reference_counts import ReferenceCounts, Segment
from tests.compare import assert_same_rows
from tests.llm.made_up import encode_text, make_documents
from tests.made_up import create_dataframe


def brute_force(
    indexed_rows: list[tuple],
    rows: list[tuple],
    min_documents: int,
    min_length: int = 1,
) -> list[tuple]:
    def normalize_lines(text: str | None) -> list[str]:
        return [
            line.strip().lower().decode() for line in encode_text(text).split(b"\n")
        ]

    counts = Counter(
        key
        for _, text in set(indexed_rows)
        for key in set(normalize_lines(text))
        if len(key) >= min_length
    )
    expected = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        dropped_indices = [
            i
            for i, key in enumerate(normalize_lines(text))
            if counts[key] >= min_documents
        ]
        retained_lines = [
            line for i, line in enumerate(lines) if i not in dropped_indices
        ]
        expected.append(
            (doc_id, len(lines), dropped_indices, "\n".join(retained_lines))
        )
    return expected


def count_filled_slots(index: LineIndex) -> int:
    return sum(bool(slot) for row in index.filters.collect() for slot in row.slots)


def test_edge_case_documents_match_brute_force(awkward_at_scale, awkward_rows):
    assert_same_rows(
        remove_common_lines(awkward_at_scale).collect(),
        brute_force(awkward_rows, awkward_rows, 10),
    )


def test_thresholds_use_document_frequency_and_code_point_length(spark):
    rows = [(1, "own\nown\né\nÉé\n Menu\r"), (2, "é\néé\nmenu\nMENU")]
    cleaned_df = remove_common_lines(
        make_documents(spark, rows), min_documents=2, min_length=2
    )
    assert_same_rows(
        cleaned_df.collect(), [(1, 5, [4], "own\nown\né\nÉé"), (2, 4, [2, 3], "é\néé")]
    )


def test_inserts_accumulate_and_deletes_revert_them(spark, tmp_path):
    rng = random.Random(6)
    rows = [
        (doc_id, "\n".join(f"line {rng.randrange(200)}" for _ in range(12)))
        for doc_id in range(60)
    ]
    documents_df = make_documents(spark, rows)
    initial_index = LineIndex.empty(spark, min_documents=3, n_shards=2).insert(
        make_documents(spark, rows[:20])
    )
    initial_index.insert(make_documents(spark, rows[10:])).save(str(tmp_path / "index"))
    full_index = LineIndex.load(spark, str(tmp_path / "index"))
    assert_same_rows(
        full_index.clean(documents_df).collect(), brute_force(rows, rows, 3)
    )

    reverted_index = full_index.delete(
        create_dataframe(spark, list(zip([*range(20, 70), 20, None])), "doc_id bigint")
    )
    assert_same_rows(
        reverted_index.clean(documents_df).collect(), brute_force(rows[:20], rows, 3)
    )
    assert_same_rows(
        reverted_index.counts.totals().collect(),
        initial_index.counts.totals().collect(),
    )
    assert (
        0
        < count_filled_slots(reverted_index)
        == count_filled_slots(initial_index)
        < count_filled_slots(full_index)
    )
    assert count_filled_slots(
        reverted_index.save(str(tmp_path / "index"))
    ) == count_filled_slots(initial_index)
    previous_version = LineIndex.load(spark, str(tmp_path / "index"), version=0)
    assert_same_rows(
        previous_version.clean(documents_df).collect(), brute_force(rows, rows, 3)
    )

    # Extra filter entries simulate false positives, which the exact counts must reject.
    false_positive_index = replace(initial_index, filters=full_index.filters)
    assert_same_rows(
        false_positive_index.clean(documents_df).collect(),
        brute_force(rows[:20], rows, 3),
    )


def test_update_writes_only_deltas_and_recovers_from_interrupted_save(
    large_data_spark, tmp_path
):
    spark, folder = large_data_spark, str(tmp_path)
    rows = [(doc_id, f"own {doc_id}\nshared {doc_id // 2}") for doc_id in range(100)]
    with pytest.raises(FileNotFoundError):
        LineIndex.load(spark, folder)
    index = (
        LineIndex.empty(spark, min_documents=2, n_shards=2)
        .insert(make_documents(spark, rows))
        .save(folder)
    )
    (tmp_path / "version=1" / "filters").mkdir(parents=True)

    index = index.delete(create_dataframe(spark, [(0,)], "doc_id bigint")).save(folder)
    rows_written = {
        path.name: pq.read_table(path).num_rows
        for path in (tmp_path / "version=1").iterdir()
        if path.is_dir()
    }
    assert (
        rows_written == {"members-1": 1, "counts-1": 2, "filters": 2}
        and count_filled_slots(index) == 49
    )
    restored_index = index.insert(make_documents(spark, rows[:2]))
    assert_same_rows(
        restored_index.clean(make_documents(spark, rows)).collect(),
        brute_force(rows, rows, 2),
    )
    assert (
        len(restored_index.counts.segments) == len(restored_index.members.segments) == 1
    )


def test_compaction_limits_segment_count(spark):
    schema = "key int, n bigint"
    counts = ReferenceCounts(spark, schema)
    for key in range(12):
        counts = counts.plus(
            Segment(create_dataframe(spark, [(key, 2), (key - 1, -1)], schema), 2)
        )
        assert len(counts.segments) <= 3
    assert_same_rows(
        counts.totals().collect(), [(-1, -1), *((key, 1) for key in range(11)), (11, 2)]
    )


def test_spark_lookup_in_nearly_full_filter_has_no_false_negatives_and_few_false_positives(
    spark,
):
    rng = random.Random(7)
    hashes = [rng.getrandbits(64) - 2**63 for _ in range(3000)]
    cuckoo = CuckooFilter([0] * 1024)
    assert all(map(cuckoo.insert, hashes[:930]))
    for value in hashes[800:930]:
        cuckoo.delete(value)
    probes_df = create_dataframe(
        spark, [(cuckoo.slots, hashes)], "slots array<smallint>, hashes array<bigint>"
    )
    hits_df = probes_df.selectExpr("slots", "explode(hashes) AS value").filter(
        might_contain("slots", "value")
    )
    matched_hashes = {row.value for row in hits_df.select("value").collect()}
    assert matched_hashes >= set(hashes[:800]) and len(matched_hashes) < 805
    assert not all(map(cuckoo.insert, hashes[930:]))
