"""Test seeded alignment against exhaustive alignment, using synthetic benchmark items and leaks."""

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from phaselens.llm import queries
from phaselens.llm.decontamination import (
    GAP,
    MATCH,
    MISMATCH,
    Decontamination,
    smith_waterman,
)
from phaselens.llm.tables import read_table
from phaselens.llm.words import tokenize_words
from tests.compare import assert_same_rows
from tests.llm.made_up import (
    make_documents,
    replace_random_words,
    random_text,
    with_clashing_columns,
)
from tests.made_up import create_dataframe

SEQUENCES = st.lists(st.integers(0, 3), max_size=12)


def reference_alignment_score(query: list, passage: list) -> int:
    scores = [[0] * (len(passage) + 1) for _ in range(len(query) + 1)]
    for i, query_word in enumerate(query):
        for j, passage_word in enumerate(passage):
            diagonal = scores[i][j] + (
                MATCH if query_word == passage_word else MISMATCH
            )
            scores[i + 1][j + 1] = max(
                0, diagonal, scores[i][j + 1] + GAP, scores[i + 1][j] + GAP
            )
    return max(map(max, scores))


def make_benchmark(spark, rows):
    return with_clashing_columns(
        create_dataframe(spark, rows, "item_id bigint, text string")
    )


@settings(deadline=None)
@given(SEQUENCES, SEQUENCES)
def test_smith_waterman_score_and_span_match_reference(query, passage):
    (score,), (start,), (end,) = smith_waterman(np.array(query), np.array([passage]))
    assert (
        score
        == reference_alignment_score(query, passage)
        == reference_alignment_score(query, passage[start:end])
    )


def test_seeded_alignment_finds_all_leaks_in_sample(spark, small_dir):
    corpus, items = (
        read_table(spark, small_dir, table).collect()
        for table in ("documents", "benchmark")
    )
    words = tokenize_words(row.text.encode() for row in corpus + items)
    token_ids = np.split(words.codes, words.offsets[1:-1])
    scores = np.zeros((len(corpus), len(items)))
    for length_bucket in np.array_split(
        np.argsort(np.diff(words.offsets)[: len(corpus)]), 20
    ):
        max_length = len(token_ids[length_bucket[-1]])
        passages = np.array(
            [
                np.append(token_ids[row], np.full(max_length - len(token_ids[row]), -1))
                for row in length_bucket
            ]
        )
        for item_index, query in enumerate(token_ids[len(corpus) :]):
            raw_scores = smith_waterman(query, passages)[0]
            scores[length_bucket, item_index] = np.where(
                raw_scores >= max(len(query), 8 * MATCH),
                raw_scores / (MATCH * len(query)),
                0,
            )
    expected = [
        (row.doc_id, int(np.count_nonzero(doc_scores)), float(doc_scores.max()) or None)
        for row, doc_scores in zip(corpus, scores)
    ]
    assert scores.any()
    assert_same_rows(
        queries.benchmark_leaks(spark, small_dir)
        .select("doc_id", "n_items", "score")
        .collect(),
        expected,
    )


def test_blockwise_search_detects_edited_copies_and_ignores_incidental_overlap(spark):
    rng = random.Random(11)
    items = [random_text(rng, 40) for _ in range(6)]
    words = items[3].split()
    copies = {
        0: f"Before it: {items[0].upper().replace(' ', ',\n')}!",
        1: f"{random_text(rng, 300)} {replace_random_words(rng, items[1], 8)} {random_text(rng, 300)}",
        2: f"{items[2]} and {items[5]} and {items[2]}",
        3: " ".join([*words[:9], *words[12:25], "in other words", *words[25:]]),
        4: " ".join(words[:12]),
        5: " ".join(sorted(words)),
        6: " ".join(words[12:24]),
    }
    corpus_df = make_documents(
        spark,
        [
            *copies.items(),
            *((doc_id, random_text(rng, 200)) for doc_id in range(10, 60)),
        ],
    )
    leaks_df = Decontamination(block_bytes=500).leaks(
        corpus_df, make_benchmark(spark, list(enumerate(items)))
    )
    actual = {
        (row.doc_id, row.item_id): (row.score, row.first_word, row.n_words)
        for row in leaks_df.collect()
    }
    assert actual.pop((1, 1))[0] >= 0.7
    assert actual == {
        (0, 0): (1, 2, 40),
        (2, 2): (1, 0, 40),
        (2, 5): (1, 41, 40),
        (3, 3): (68 / 80, 0, 40),
    }


def test_drop_contaminated_handles_edge_cases_and_skew(large_data_spark, awkward_rows):
    rng = random.Random(12)
    item = random_text(rng, 30)
    null_id_item = random_text(rng, 30)
    contaminated_rows = [
        (doc_id, f"{random_text(rng, 5)} {item}") for doc_id in range(1000, 1050)
    ]
    contaminated_rows += [
        *[(None, null_id_item)] * 2,
        (4, f"{random_text(rng, 100_000)} {item}"),
    ]
    benchmark_df = make_benchmark(
        large_data_spark,
        [(1, item), (1, item), (None, null_id_item), (2, None), (3, ""), (4, "one")],
    )
    cleaned_df = Decontamination().drop_contaminated(
        make_documents(large_data_spark, awkward_rows + contaminated_rows), benchmark_df
    )
    assert_same_rows(
        cleaned_df.collect(), make_documents(large_data_spark, awkward_rows).collect()
    )


def test_tokenization_ignores_case_and_punctuation_in_any_script():
    words = tokenize_words(
        ["«Élan», Straße—x_2".encode(), b"", b"bad\xffbyte", "日本語ok".encode()]
    )
    tokens = words.vocabulary.take(words.codes).to_pylist()
    assert tokens == ["élan", "straße", "x", "2", "bad", "byte", "日", "本", "語", "ok"]
    assert list(words.offsets) == [0, 4, 4, 6, 10]
