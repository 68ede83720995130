"""Remove duplicate word sequences by iteratively doubling the match length.

A window can only be a duplicate if every shorter window inside it is. Each full window is therefore represented by
one short *seed* within it, selected by content so that identical windows get the same seed and adjacent windows tend
to share one. Each iteration counts the seeds across the corpus. Only duplicate seeds are doubled in length and
recounted, on just the passages that contain them, until no candidates remain or the full length is reached.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import xxhash
from pyspark.sql import DataFrame

from phaselens.llm.arrays import find_minimisers, find_runs, hash_windows
from phaselens.llm.batches import explode_rows
from phaselens.llm.corpus import to_keyed_documents
from phaselens.llm.sieve import (
    PASSAGE_COLUMNS,
    DuplicateWindowFilter,
    count_occurrences,
)


def remove_repeated_words(
    documents: DataFrame, window_words: int = 35, seed_words: int = 9
) -> DataFrame:
    """Remove every window of `window_words` words that occurs more than once, within or across documents.

    Returns `doc_id`, `n_words`, `n_removed`, the removed `spans` as word offsets, and the remaining words joined by
    spaces as `text`. Words are split on ASCII whitespace and not normalized; full windows are compared by 128-bit
    hash. `seed_words` only affects performance. All occurrences are removed, including the first, so duplicate rows
    each lose all their windows. Nothing is removed from texts shorter than a window, including null and empty ones.
    """
    if seed_words < 1:
        raise ValueError("a seed cannot be empty")
    window_filter = DuplicateWindowFilter(window_words, by_words=True)
    keyed_documents = to_keyed_documents(documents)
    passages = window_filter.whole(keyed_documents)
    lengths = (min(seed_words, window_words),)
    while True:
        candidates = explode_rows(
            passages.select(*PASSAGE_COLUMNS, "content"),
            partial(_find_candidates, lengths=lengths, window_words=window_words),
            "high bigint, low bigint, first int, stop int",
            PASSAGE_COLUMNS,
        )
        passages = window_filter.strike(
            passages,
            count_occurrences(candidates, ["high", "low"]).filter("copies = 1"),
        )
        if lengths[-1] == window_words or passages.isEmpty():
            break
        lengths = (*lengths, min(2 * lengths[-1], window_words))
    deduplicated = window_filter.remove(keyed_documents, passages)
    return deduplicated.selectExpr(
        "doc_id",
        "size AS n_words",
        "n_removed",
        "spans",
        "CAST(kept AS string) AS text",
    )


def _find_candidates(
    content: bytes, lengths: tuple[int, ...], window_words: int
) -> tuple[np.ndarray, ...]:
    """Extend each seed through `lengths`, and return its hash and the run of full windows it represents."""
    word_hashes = np.frombuffer(
        b"".join(map(xxhash.xxh3_128_digest, content.split())), np.uint64
    ).reshape(-1, 2)
    seed_hashes = hash_windows(word_hashes[:, 0], lengths[0])
    seed_starts = find_minimisers(seed_hashes, window_words - lengths[0] + 1)
    for prev_length, length in pairwise(lengths):
        # Extend the seed to the right if it still fits in the full window, and otherwise to the left.
        window_starts = np.arange(len(seed_starts))
        fits_right = seed_starts + length <= window_starts + window_words
        seed_starts = np.where(
            fits_right,
            seed_starts,
            np.maximum(seed_starts + prev_length - length, window_starts),
        )
        seed_hashes = hash_windows(word_hashes[:, 0], length)
    run_starts, run_stops = find_runs(seed_starts)
    hash_high = seed_hashes[seed_starts[run_starts]]
    # Below the full length, a collision only keeps a candidate for one more iteration, so 64 bits are enough.
    hash_low = (
        hash_windows(word_hashes[:, 1], window_words)
        if lengths[-1] == window_words
        else np.zeros_like(hash_high)
    )
    return hash_high.view(np.int64), hash_low.view(np.int64), run_starts, run_stops
