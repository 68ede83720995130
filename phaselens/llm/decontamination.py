"""Detect benchmark test items, including edited copies, in training documents.

The benchmark is a fixed set of queries, so it is sent to the executors in size-bounded blocks and document text is
never shuffled. The first pass computes the corpus frequency of each word in a block, to separate rare n-grams from
those likely to match by chance. The second pass uses the rare n-grams as seeds to join passages to items, and scores
each candidate pair with Smith-Waterman alignment. Rarity is estimated from word frequencies rather than n-gram
counts, because an item that has leaked into thousands of documents would otherwise have no rare n-grams.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from phaselens.llm.arrays import concat_ranges, find_runs, hash_windows
from phaselens.llm.batches import map_batches, values
from phaselens.llm.corpus import (
    IDENTITY_COLUMNS,
    to_keyed_documents,
    select_and_cast,
    spill_to_storage,
    drop_rejected,
)
from phaselens.llm.words import TokenizedTexts, tokenize_words

MATCH, MISMATCH, GAP = 2, -1, -1

_LEAK_SCHEMA = "item_id bigint, score double, first_word bigint, n_words bigint"
_CELLS_PER_BATCH = 1 << 18


class _SeedIndexBlock(NamedTuple):
    """A block of benchmark items and their seeds, sorted by hash, with each seed's item index and word offset."""

    item_ids: pa.Array
    items: TokenizedTexts
    seed_hashes: np.ndarray
    seed_items: np.ndarray
    seed_places: np.ndarray


@dataclass(frozen=True)
class Decontamination:
    """Matches documents against a `benchmark` (`item_id`, `text`), ignoring case and punctuation.

    A passage leaks an item if it scores at least as high as a verbatim copy of a `min_score` fraction of the item.
    That length is clamped between `min_words` and `enough_words`, so items shorter than `min_words`, including null
    and empty ones, never match. An n-gram of `seed_words` words is rare if its probability of occurring by chance at
    a given position is below `max_chance`; the rarer half of each item's n-grams always qualifies. Each block holds
    about `block_bytes` of item text.
    """

    seed_words: int = 3
    max_chance: float = 1e-7
    min_score: float = 0.5
    min_words: int = 8
    enough_words: int = 50
    block_bytes: int = 16 << 20

    def __post_init__(self) -> None:
        if not 1 <= self.seed_words <= self.min_words <= self.enough_words:
            raise ValueError("expected 1 <= seed_words <= min_words <= enough_words")

    def leaks(self, documents: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return the best passage's `score` (at most 1), `first_word` and `n_words` per row and leaked `item_id`.

        Duplicate rows each get the same result, and duplicate items count once. Null and empty texts never match.
        """
        keyed_docs = to_keyed_documents(documents)
        block_results = []
        for items in self._blocks(benchmark):
            block = self._seeded(items, keyed_docs)
            block_results.append(
                spill_to_storage(
                    map_batches(
                        keyed_docs,
                        partial(self._search, block),
                        _LEAK_SCHEMA,
                        IDENTITY_COLUMNS,
                    )
                )
            )
        return reduce(DataFrame.union, block_results)

    def drop_contaminated(
        self, documents: DataFrame, benchmark: DataFrame
    ) -> DataFrame:
        """Drop documents that leak any benchmark item."""
        return drop_rejected(documents, self.leaks(documents, benchmark))

    def _blocks(self, benchmark: DataFrame) -> Iterator[pa.Table]:
        items = spill_to_storage(
            select_and_cast(benchmark, item_id="bigint", text="binary")
            .filter("text IS NOT NULL")
            .distinct()
        )
        n_blocks = (
            items.agg(F.sum(length("text"))).first()[0] or 0
        ) // self.block_bytes + 1
        for block_id in range(n_blocks):
            yield items.filter(
                f"pmod(xxhash64(item_id, text), {n_blocks}) = {block_id}"
            ).toArrow()

    def _seeded(self, block: pa.Table, keyed_docs: DataFrame) -> _SeedIndexBlock:
        items = tokenize_words(values(block["text"]))
        lengths = np.diff(items.offsets)
        starts = concat_ranges(
            items.offsets[:-1],
            np.where(lengths >= self.min_words, lengths - self.seed_words + 1, 0),
        )
        item_indices = items.texts_at(starts)
        hashes = hash_windows(items.codes, self.seed_words)[starts]
        word_freqs = _compute_word_frequencies(keyed_docs, items.vocabulary)[
            items.codes
        ]
        # An n-gram shared by many items joins a passage to all of them, so scale its probability by its count.
        _, ngram_ids, ngram_counts = np.unique(
            hashes, return_inverse=True, return_counts=True
        )
        match_probs = (
            word_freqs[starts[:, None] + np.arange(self.seed_words)].prod(axis=1)
            * ngram_counts[ngram_ids]
        )
        is_rare = match_probs < self.max_chance
        for start, stop in zip(*find_runs(item_indices)):
            is_rare[start:stop] |= match_probs[start:stop] <= np.median(
                match_probs[start:stop]
            )
        seeds = np.flatnonzero(is_rare)[np.argsort(hashes[is_rare])]
        word_offsets = starts - items.offsets[item_indices]
        return _SeedIndexBlock(
            block["item_id"].combine_chunks(),
            items,
            hashes[seeds],
            item_indices[seeds],
            word_offsets[seeds],
        )

    def _search(self, block: _SeedIndexBlock, batch: pa.RecordBatch) -> list:
        words = tokenize_words(values(batch["content"]))
        codes = words.coded_by(block.items.vocabulary)
        candidates = self._joined(block, words, codes)
        matches = [np.empty((5, 0), np.int64)]
        for start, stop in zip(*find_runs(candidates[0])):
            item = candidates[0, start]
            query = block.items.codes[
                block.items.offsets[item] : block.items.offsets[item + 1]
            ]
            chunks = np.array_split(
                candidates[:, start:stop],
                1 + (stop - start) * len(query) // _CELLS_PER_BATCH,
                axis=1,
            )
            matches += [self._aligned(query, words, codes, chunk) for chunk in chunks]
        items, rows, raw_scores, starts, ends = np.hstack(matches)
        sort_order = np.lexsort((ends, starts, -raw_scores, rows, items))
        best = sort_order[find_runs((items << 32 | rows)[sort_order])[0]]
        scores = raw_scores / (MATCH * np.diff(block.items.offsets)[items])
        identity_cols = batch.select(IDENTITY_COLUMNS).take(rows[best]).columns
        return [
            *identity_cols,
            block.item_ids.take(items[best]),
            scores[best],
            starts[best],
            (ends - starts)[best],
        ]

    def _joined(
        self, block: _SeedIndexBlock, words: TokenizedTexts, codes: np.ndarray
    ) -> np.ndarray:
        """Return the item, row and start offset of each passage that shares a seed with an item, sorted by item.

        A passage is four times the item length and starts at a multiple of the item length, so seeds from the same
        copy usually map to the same passage, with room for insertions on both sides.
        """
        in_vocabulary = codes < len(block.items.vocabulary)
        n_ngrams = max(len(codes) - self.seed_words + 1, 0)
        starts = np.flatnonzero(
            np.all(
                [in_vocabulary[shift:][:n_ngrams] for shift in range(self.seed_words)],
                axis=0,
            )
        )
        hashes = hash_windows(codes, self.seed_words)[starts]
        first_seed = np.searchsorted(block.seed_hashes, hashes)
        n_seeds = np.searchsorted(block.seed_hashes, hashes, side="right") - first_seed
        seeds = concat_ranges(first_seed, n_seeds)
        starts = np.repeat(starts, n_seeds)
        items = block.seed_items[seeds]
        rows = words.texts_at(starts)
        lengths = np.diff(block.items.offsets)[items]
        match_starts = starts - words.offsets[rows] - block.seed_places[seeds]
        return np.unique(
            [items, rows, np.maximum(match_starts // lengths - 1, 0) * lengths], axis=1
        )

    def _aligned(
        self,
        query: np.ndarray,
        words: TokenizedTexts,
        codes: np.ndarray,
        candidates: np.ndarray,
    ) -> np.ndarray:
        """Align candidates with `query` and return the item, row, raw score, start and end of each leak."""
        _, rows, passage_starts = candidates
        positions = (words.offsets[rows] + passage_starts)[:, None] + np.arange(
            4 * len(query)
        )
        passages = np.where(
            positions < words.offsets[rows + 1, None],
            codes.take(positions, mode="clip"),
            -1,
        )
        required_words = np.clip(
            self.min_score * len(query), self.min_words, self.enough_words
        )
        has_min_overlap = np.isin(passages, query).sum(axis=1) >= required_words
        if not has_min_overlap.any():
            return np.empty((5, 0), np.int64)
        items, rows, passage_starts = candidates[:, has_min_overlap]
        raw_scores, starts, ends = smith_waterman(query, passages[has_min_overlap])
        return np.array(
            [items, rows, raw_scores, passage_starts + starts, passage_starts + ends]
        )[:, raw_scores >= MATCH * required_words]


def smith_waterman(
    query: np.ndarray, passages: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the score, start and end of the best local alignment of `query` within each row of `passages`.

    Each cell packs the score in its upper 32 bits and the alignment start in its lower 32, so no traceback is needed.
    """
    score_scale = 1 << 32
    initial_row = np.arange(passages.shape[1] + 1)
    gap_penalties = GAP * score_scale * initial_row
    cells = np.tile(initial_row, (len(passages), 1))
    best = cells.copy()
    for word in query:
        diagonal = cells[:, :-1] + np.where(
            passages == word, MATCH * score_scale, MISMATCH * score_scale
        )
        cells[:, 1:] = np.maximum(
            np.maximum(diagonal, cells[:, 1:] + GAP * score_scale), initial_row[1:]
        )
        # The gap penalty is linear, so all gaps along a row reduce to one cumulative maximum.
        cells = np.maximum.accumulate(cells - gap_penalties, axis=1) + gap_penalties
        np.maximum(best, cells, out=best)
    ends = (best // score_scale).argmax(axis=1)
    return *np.divmod(best[np.arange(len(passages)), ends], score_scale), ends


def _compute_word_frequencies(
    keyed_docs: DataFrame, vocabulary: pa.StringArray
) -> np.ndarray:
    """Return the relative frequency of each vocabulary word in the corpus."""

    def count_words(batch: pa.RecordBatch) -> tuple:
        counts = np.bincount(
            tokenize_words(values(batch["content"])).coded_by(vocabulary)
        )
        return np.flatnonzero(counts), counts[counts > 0]

    batch_counts = map_batches(
        keyed_docs.select("content"), count_words, "word bigint, n bigint"
    )
    totals = batch_counts.groupBy("word").agg(F.sum("n").alias("n")).toArrow()
    counts = np.bincount(
        values(totals["word"]), values(totals["n"]), len(vocabulary) + 1
    )
    return counts / max(counts.sum(), 1)
