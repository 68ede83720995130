"""Test byte- and word-level substring deduplication against brute-force window counts on synthetic documents."""

import random
from collections import Counter

import pytest

from phaselens.llm.sieve import DuplicateWindowFilter
from phaselens.llm.substring_dedup import remove_repeated_words
from phaselens.llm.suffix_dedup import remove_repeated_bytes
from tests.compare import assert_same_rows
from tests.llm.made_up import encode_text, make_documents, random_text, flags_to_spans


def brute_force(documents: list[tuple], length: int):
    """Yield (id, token count, removed count, removed spans, retained tokens) per document. Tokens are bytes or words."""
    window_counts = Counter(
        tokens[start : start + length]
        for _, tokens in documents
        for start in range(len(tokens) - length + 1)
    )
    for doc_id, tokens in documents:
        removal_mask = [False] * len(tokens)
        for start in range(len(tokens) - length + 1):
            if window_counts[tokens[start : start + length]] > 1:
                removal_mask[start : start + length] = [True] * length
        retained_tokens = [
            token for token, is_removed in zip(tokens, removal_mask) if not is_removed
        ]
        yield doc_id, len(tokens), sum(removal_mask), flags_to_spans(
            removal_mask
        ), retained_tokens


def collect_rows(result_df) -> list[tuple]:
    return [
        (*row[:3], [tuple(span) for span in row.spans], row[4])
        for row in result_df.collect()
    ]


def check_bytes(result_df, rows, length):
    expected = brute_force(
        [(doc_id, encode_text(text)) for doc_id, text in rows], length
    )
    assert_same_rows(
        collect_rows(result_df),
        [(*fields, bytes(retained_bytes)) for *fields, retained_bytes in expected],
    )


def check_words(result_df, rows, length):
    expected = brute_force(
        [(doc_id, tuple(encode_text(text).split())) for doc_id, text in rows], length
    )
    assert_same_rows(
        collect_rows(result_df),
        [
            (*fields, b" ".join(retained_words).decode())
            for *fields, retained_words in expected
        ],
    )


def random_binary_texts(separator: str) -> list[tuple]:
    """Generate texts over a two-letter alphabet, so nearly all short windows repeat and some long ones do by chance."""
    rng = random.Random(2)
    return [
        (doc_id, separator.join(rng.choices("ab", k=rng.randrange(150))))
        for doc_id in range(40)
    ]


def test_byte_dedup_handles_edge_cases(awkward, awkward_rows):
    check_bytes(remove_repeated_bytes(awkward), awkward_rows, 200)


def test_word_dedup_handles_edge_cases(awkward, awkward_rows):
    check_words(remove_repeated_words(awkward), awkward_rows, 35)


def test_splitting_skewed_anchors_preserves_results(large_data_spark):
    rows = random_binary_texts("")
    check_bytes(
        remove_repeated_bytes(
            make_documents(large_data_spark, rows), 15, snippets_per_anchor=1
        ),
        rows,
        15,
    )


def test_doubling_from_single_words_supports_non_power_of_two_length(large_data_spark):
    rows = random_binary_texts(" ")
    check_words(
        remove_repeated_words(make_documents(large_data_spark, rows), 15, seed_words=1),
        rows,
        15,
    )


def test_matches_require_full_window_within_one_document(spark):
    rows = [(1, "abcde"), (2, "fghij"), (3, "cdefgh"), (4, "xxabcdé"), (5, "bcdè")]
    retained_bytes = {
        row.doc_id: row.kept
        for row in remove_repeated_bytes(
            make_documents(spark, rows), length=4
        ).collect()
    }
    assert retained_bytes == {
        1: b"e",
        2: b"fghij",
        3: b"cdefgh",
        4: b"xx\xa9",
        5: b"\xa8",
    }


def test_doubling_stops_when_no_candidates_remain(spark, monkeypatch):
    rng, candidate_counts = random.Random(3), []
    monkeypatch.setattr(
        type(spark.range(0)),
        "isEmpty",
        lambda df: candidate_counts.append(df.count()) or not candidate_counts[-1],
    )
    rows = [(doc_id, random_text(rng, 100)) for doc_id in range(5)]
    check_words(remove_repeated_words(make_documents(spark, rows)), rows, 35)
    assert candidate_counts == [0]


def test_rejects_zero_length_window():
    with pytest.raises(ValueError, match="empty"):
        DuplicateWindowFilter(0, by_words=True)
