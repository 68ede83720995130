"""Test preference formatting against a pure-Python reference, using synthetic chat turns."""

import random
import re
from itertools import takewhile

import pytest

from phaselens.llm.preferences import ChatTemplate, build_preference_pairs
from tests.compare import executed_plan
from tests.llm.made_up import with_clashing_columns
from tests.made_up import create_dataframe

PLAIN_TEMPLATE = ChatTemplate(before_role="[", after_role="]", end="|")


def make_turns(spark, rows):
    schema_ddl = "pair_id bigint, chosen boolean, turn int, role string, text string"
    return with_clashing_columns(create_dataframe(spark, rows, schema_ddl))


def make_conversation(pair_id: int, chosen: bool, turns: list[tuple]) -> list[tuple]:
    return [
        (pair_id, chosen, index if chosen else 5000 * index, *turn)
        for index, turn in enumerate(turns)
    ]


def collect_pairs(pairs_df) -> dict[int, tuple]:
    """Return each pair's prompt, both completions and the text selected by each mask, concatenated across parts."""
    pairs = {}
    for row in sorted(pairs_df.collect()):
        masked_texts = (
            [row[side][start:end] for start, end in row[f"{side}_mask"]]
            for side in ("chosen", "rejected")
        )
        parts = zip(
            pairs.get(row.pair_id, ("", "", "", [], [])),
            (row.prompt, row.chosen, row.rejected, *masked_texts),
        )
        pairs[row.pair_id] = tuple(acc + part for acc, part in parts)
    return pairs


def brute_force(chosen: list[tuple], rejected: list[tuple]) -> tuple:
    prefix_length = len(
        list(takewhile(lambda pair: pair[0] == pair[1], zip(chosen, rejected)))
    )
    sections = chosen[:prefix_length], chosen[prefix_length:], rejected[prefix_length:]
    rendered = (
        "".join(f"[{role}]{text}|" for role, text in turns) for turns in sections
    )
    return *rendered, *(
        [f"{text}|" for role, text in turns if role == "assistant"]
        for turns in sections[1:]
    )


def test_renders_default_template_without_python_udfs(spark):
    prompt_turns = [("user", "Hi 😀"), ("assistant", "Hello"), ("user", "2+2?")]
    rows = make_conversation(
        1, True, [*prompt_turns, ("assistant", "4")]
    ) + make_conversation(1, False, [*prompt_turns, ("assistant", "5 😀")])
    pairs_df = build_preference_pairs(make_turns(spark, rows))
    (pair,) = pairs_df.collect()
    assert pair.prompt == "".join(
        f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in prompt_turns
    )
    assert (pair.n_prompt_turns, pair.chosen) == (
        3,
        "<|im_start|>assistant\n4<|im_end|>\n",
    )
    assert (pair.chosen_mask, pair.rejected_mask) == ([(22, 34)], [(22, 36)])
    assert not re.search("Python|Pandas|Arrow", executed_plan(pairs_df))


@pytest.mark.parametrize("turns_per_row", [2, 1024])
def test_single_and_multi_row_pairs_match_brute_force(large_data_spark, turns_per_row):
    rng, rows, expected = random.Random(16), [], {}
    turns = [(role, text) for role in ("user", "assistant") for text in ("", "é😀")]
    for pair_id in range(200):
        prompt_turns = rng.choices(turns, k=rng.randrange(6))
        chosen, rejected = (
            prompt_turns + rng.choices(turns, k=rng.randrange(min_turns, 6))
            for min_turns in (1, 0)
        )
        rows += make_conversation(pair_id, True, chosen) + make_conversation(
            pair_id, False, rejected
        )
        expected[pair_id] = brute_force(chosen, rejected)
    rng.shuffle(rows)
    assert (
        collect_pairs(
            build_preference_pairs(
                make_turns(large_data_spark, rows), PLAIN_TEMPLATE, turns_per_row
            )
        )
        == expected
    )


def test_handles_nulls_ties_duplicates_and_long_turns(spark):
    long_text = "x" * 2_000_000
    turns = [(None, None, None), (1, "b", ""), (1, "a", "")]
    rows = [(1, side, *turn) for side in (True, False, True) for turn in turns]
    rows += [
        (2, False, 0, "assistant", long_text),
        (None, True, 0, "user", "lost"),
        (3, None, 0, "user", "lost"),
    ]
    assert collect_pairs(
        build_preference_pairs(make_turns(spark, rows), PLAIN_TEMPLATE)
    ) == {
        1: ("[]|[a]|[b]|", "", "", [], []),
        2: ("", "", f"[assistant]{long_text}|", [], [f"{long_text}|"]),
    }


def test_splits_large_conversation_with_tied_turn_numbers_into_bounded_rows(spark):
    select_exprs = (
        "7 AS pair_id",
        "explode(array(true, false)) AS chosen",
        "0 AS turn",
        "'assistant' AS role",
        "id",
    )
    turns_df = (
        spark.range(10_000, 30_000)
        .selectExpr(*select_exprs)
        .where("chosen OR id != 25000")
    )
    pairs_df = build_preference_pairs(
        turns_df.withColumnRenamed("id", "text"), PLAIN_TEMPLATE, turns_per_row=1000
    )
    sizes = pairs_df.selectExpr(
        "part", "n_prompt_turns", "size(chosen_mask)", "size(rejected_mask)"
    ).collect()
    assert [row[1:] for row in sorted(sizes)] == [(1000, 0, 0)] * 15 + [
        (0, 1000, 1000)
    ] * 4 + [(0, 1000, 999)]


def test_empty_input_returns_no_pairs(spark):
    assert not build_preference_pairs(make_turns(spark, [])).collect()
