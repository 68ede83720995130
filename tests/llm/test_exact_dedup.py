"""Test Grace hash deduplication against an in-memory reference, using synthetic documents."""

import hashlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from phaselens.llm.exact_dedup import ExactDedup, find_first_occurrences
from tests.compare import assert_same_rows
from tests.llm.made_up import encode_text, make_documents
from tests.made_up import create_dataframe

COLUMNS = ["doc_id", "keep_id", "group_size", "kept", "digest"]


def brute_force(rows: list[tuple]) -> list[tuple]:
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(encode_text(text).lower(), []).append(doc_id)
    expected = []
    for text, ids in groups.items():
        keep_id = max((doc_id for doc_id in ids if doc_id is not None), default=None)
        expected += [
            (
                doc_id,
                keep_id,
                len(ids),
                doc_id == keep_id,
                hashlib.sha256(text).digest(),
            )
            for doc_id in ids
        ]
    return expected


@given(st.lists(st.binary(max_size=2)))
def test_find_first_occurrences_handles_hash_collisions(contents):
    assert list(find_first_occurrences(contents, hash_of=lambda _: -1)) == [
        contents.index(content) for content in contents
    ]


def test_edge_case_documents_match_brute_force(awkward, awkward_rows):
    assert_same_rows(
        ExactDedup().groups(awkward).select(COLUMNS).collect(),
        brute_force(awkward_rows),
    )


def test_spilling_and_recursive_partitioning_preserve_results(
    awkward_at_scale, awkward_rows
):
    groups_df = ExactDedup(table_records=2, table_bytes=1000).groups(awkward_at_scale)
    assert_same_rows(groups_df.select(COLUMNS).collect(), brute_force(awkward_rows))


def test_handles_hot_key(spark):
    df = spark.range(30_000).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 'hot', string(id)) AS text"
    )
    groups_df = (
        ExactDedup()
        .groups(df)
        .selectExpr("group_size", "if(kept, null, keep_id) AS loses_to")
    )
    expected = [(1, None, 20_000), (10_000, None, 1), (10_000, 29_997, 9_999)]
    assert_same_rows(
        groups_df.groupBy("group_size", "loses_to").count().collect(), expected
    )


def test_drop_copies_preserves_columns_and_deduplicates_identical_rows(spark):
    df = make_documents(
        spark,
        [
            (1, "a"),
            (2, "A"),
            (2, "A"),
            (2, "b"),
            (3, None),
            (4, ""),
            (None, "b"),
            (None, "c"),
        ],
    )
    deduplicated_df = ExactDedup().drop_copies(df)
    assert deduplicated_df.columns == df.columns
    assert_same_rows(
        deduplicated_df.collect(),
        make_documents(spark, [(2, "A"), (2, "b"), (4, ""), (None, "c")]).collect(),
    )


@pytest.mark.parametrize(
    "ignore_case, keep_ids", [(True, [1, 1, 2, 4, 4, 5]), (False, [0, 1, 2, 3, 4, 5])]
)
def test_case_folding_is_ascii_only_and_handles_invalid_utf8(
    spark, ignore_case, keep_ids
):
    texts = [
        "IΣÉ".encode(),
        "iΣÉ".encode(),
        "iσé".encode(),
        b"\xe2A\xff",
        b"\xe2a\xff",
        b"\xe2a\xfe",
    ]
    groups_df = ExactDedup(ignore_case).groups(
        create_dataframe(spark, list(enumerate(texts)), "doc_id bigint, text binary")
    )
    assert [row.keep_id for row in sorted(groups_df.collect())] == keep_ids


def test_missing_column_error_includes_column_name(spark):
    with pytest.raises(ValueError, match="column text"):
        ExactDedup().groups(spark.range(1).toDF("doc_id"))
