"""Format chosen and rejected conversations as preference pairs, using only built-in Spark expressions."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    col,
    collect_set,
    concat,
    expr,
    length,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from phaselens.llm.corpus import select_and_cast, spill_to_storage
from phaselens.operators.joins import lookup_join
from phaselens.operators.running import with_row_index

_SIDES = ("chosen", "rejected")


@dataclass(frozen=True)
class ChatTemplate:
    """A chat turn format, ChatML by default. The loss mask covers the text and `end` of each `trained_role` turn."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    end: str = "<|im_end|>\n"
    trained_role: str = "assistant"

    def render(self, turns: Column) -> Column:
        """Render an array of turns as a single string."""

        def render_turn(turn: Column) -> Column:
            return concat(
                lit(self.before_role),
                turn.role,
                lit(self.after_role),
                turn.text,
                lit(self.end),
            )

        return array_join(transform(turns, render_turn), "")

    def mask(self, turns: Column) -> Column:
        """Return the loss mask as [start, end) spans of the rendered turns, measured in code points."""

        def accumulate_spans(acc: Column, turn: Column) -> Column:
            start = (
                acc.offset + length(turn.role) + len(self.before_role + self.after_role)
            )
            end = start + length(turn.text) + len(self.end)
            extended_spans = array_append(
                acc.spans, struct(start.alias("start"), end.alias("end"))
            )
            spans = when(turn.role == self.trained_role, extended_spans).otherwise(
                acc.spans
            )
            return struct(end.alias("offset"), spans.alias("spans"))

        initial_value = expr(
            "struct(0 AS offset, CAST(array() AS array<struct<start: int, end: int>>) AS spans)"
        )
        return aggregate(turns, initial_value, accumulate_spans).spans


def build_preference_pairs(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), turns_per_row: int = 1024
) -> DataFrame:
    """Build a prompt and two masked completions per pair from (`pair_id`, `chosen`, `turn`, `role`, `text`) rows.

    `prompt` is the longest common prefix of the two conversations and has `n_prompt_turns` turns. `chosen` and
    `rejected` hold the remaining turns, and `chosen_mask` and `rejected_mask` hold the spans to train on. Identical
    conversations produce two empty completions. A missing side produces an empty prompt and one empty completion.

    Each pair is split into chunks of `turns_per_row` turns, with one row per `part`, so that no conversation is too
    large for a task. Concatenate the parts in order to reconstruct the full pair.

    Rows are deduplicated, and ties on turn number are broken by role and text. A null turn number defaults to 0, and
    a null role or text to an empty string. Rows with a null `pair_id` or `chosen` cannot be assigned to a
    conversation and are dropped.
    """
    turns = select_and_cast(
        turns,
        pair_id="bigint",
        chosen="boolean",
        turn="bigint",
        role="string",
        text="string",
    )
    turns = turns.dropna(subset=["pair_id", "chosen"]).fillna(
        {"turn": 0, "role": "", "text": ""}
    )
    long_pairs = spill_to_storage(
        turns.groupBy("pair_id")
        .count()
        .filter(col("count") > turns_per_row)
        .select("pair_id")
    )
    n_long_pairs = long_pairs.count()
    short_pair_turns, long_pair_turns = (
        lookup_join(turns, long_pairs, ["pair_id"], how, n_long_pairs)
        for how in ("left_anti", "left_semi")
    )
    parts = _compare_turns(short_pair_turns.withColumn("part", expr("0L")))
    if n_long_pairs:
        parts = parts.unionByName(
            _compare_turns_chunked(long_pair_turns, n_long_pairs, turns_per_row)
        )

    completions = {
        side: F.slice(side, col("shared") + 1, size(side)) for side in _SIDES
    }
    return parts.select(
        "pair_id",
        "part",
        col("shared").alias("n_prompt_turns"),
        template.render(F.slice("chosen", 1, col("shared"))).alias("prompt"),
        *(
            template.render(completion).alias(side)
            for side, completion in completions.items()
        ),
        *(
            template.mask(completion).alias(f"{side}_mask")
            for side, completion in completions.items()
        ),
    )


def _compare_turns_chunked(
    turns: DataFrame, n_pairs: int, turns_per_row: int
) -> DataFrame:
    """Split long conversations into parts and apply `_compare_turns` to each part.

    Turns are indexed in parallel. `shared` is set to 0 for all parts after the first one that diverges (`fork`).
    """
    indexed_turns = with_row_index(turns.distinct(), turns.columns)
    start_positions = indexed_turns.groupBy("pair_id", "chosen").agg(
        F.min("position").alias("first")
    )
    indexed_turns = lookup_join(
        indexed_turns,
        start_positions,
        ["pair_id", "chosen"],
        table_rows=len(_SIDES) * n_pairs,
    )
    parts = spill_to_storage(
        _compare_turns(
            indexed_turns.withColumn(
                "part", expr(f"(position - first) div {turns_per_row:d}")
            )
        )
    )
    diverged_parts = parts.filter("shared < greatest(size(chosen), size(rejected))")
    joined = lookup_join(
        parts,
        diverged_parts.groupBy("pair_id").agg(F.min("part").alias("fork")),
        ["pair_id"],
        "left",
        n_pairs,
    )
    return joined.withColumn("shared", expr("if(part > fork, 0, shared)")).drop("fork")


def _compare_turns(turns: DataFrame) -> DataFrame:
    """Collect both sides' sorted turns per pair and part, and compute their common prefix length (`shared`)."""
    turn = struct("turn", "role", "text")
    is_chosen = col("chosen")
    parts = turns.groupBy("pair_id", "part").agg(
        sort_array(collect_set(when(is_chosen, turn))).alias("chosen"),
        sort_array(collect_set(when(~is_chosen, turn))).alias("rejected"),
    )
    match_expr = (
        "zip_with(chosen, rejected, (a, b) -> a.role <=> b.role AND a.text <=> b.text)"
    )
    return parts.withColumn(
        "shared",
        expr(
            f"CAST(array_position(array_append({match_expr}, false), false) - 1 AS int)"
        ),
    )
