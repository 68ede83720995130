"""Detect license texts and notices in documents using patience alignment.

Words that occur exactly once in both a text window and a template serve as anchors. The algorithm keeps the longest
subsequence of anchors that appear in the same order on both sides, then recursively aligns the gaps between them.
The *coverage* of a match is the fraction of the template's words that are aligned.
"""

import math
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from phaselens.llm.batches import map_batches, values
from phaselens.llm.corpus import to_keyed_documents
from phaselens.llm.license_templates import TEMPLATES, LicenseTemplate
from phaselens.llm.words import tokenize_words

# Maximum length of a match, as a multiple of the template length.
_MAX_SPAN_FACTOR = 2
_MATCHES_SCHEMA = "matches array<struct<license: string, coverage: double, first_word: int, n_words: int>>"


class _Match(NamedTuple):
    license: str
    coverage: float
    first_word: int
    n_words: int


class _EncodedTemplate(NamedTuple):
    """A dictionary-encoded template with word counts. `needs` is the minimum number of aligned words for a match."""

    license: str
    words: list[int]
    required: set[int]
    counts: np.ndarray
    needs: int


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Return `doc_id` and the license `matches` for each row, with the best match first.

    Each match has `license`, `coverage`, `first_word` and `n_words`. Matching ignores case, punctuation and line
    breaks. When matches overlap, the highest-scoring one is kept, where the score is the number of aligned words
    minus the unaligned words on both sides. Null and empty texts have no matches, and duplicate rows get identical
    results. Does not trigger a shuffle.
    """
    if not 0 < min_coverage <= 1:
        raise ValueError("the coverage must be above 0 and at most 1")
    template_tokens = tokenize_words(
        text.encode()
        for template in templates
        for text in (template.text, template.required)
    )
    template_codes = np.split(template_tokens.codes, template_tokens.offsets[1:-1])
    vocab_size = len(template_tokens.vocabulary)
    encoded_templates = [
        _EncodedTemplate(
            template.license,
            word_codes.tolist(),
            set(required_codes.tolist()),
            np.bincount(word_codes, minlength=vocab_size + 1),
            math.ceil(round(min_coverage * len(word_codes), 9)),
        )
        for template, word_codes, required_codes in zip(
            templates, template_codes[::2], template_codes[1::2]
        )
        if len(word_codes)
    ]

    def scan_batch(batch: pa.RecordBatch) -> list:
        tokens = tokenize_words(values(batch["content"]))
        codes = tokens.coded_by(template_tokens.vocabulary)
        known_positions = np.flatnonzero(codes < vocab_size)
        word_keys, counts = np.unique(
            tokens.texts_at(known_positions) << 32 | codes[known_positions],
            return_counts=True,
        )
        rows = word_keys >> 32
        word_keys = word_keys & 0xFFFFFFFF
        matches_by_row = [[] for _ in range(len(batch))]
        for template in encoded_templates:
            # The bag-of-words overlap is an upper bound on the number of aligned words.
            overlap = np.bincount(rows, np.minimum(counts, template.counts[word_keys]))
            for row in np.flatnonzero(overlap >= template.needs):
                matches_by_row[row] += _find_matches(
                    codes[tokens.offsets[row] : tokens.offsets[row + 1]], template
                )
        return [
            batch["doc_id"],
            [_drop_overlapping_matches(matches) for matches in matches_by_row],
        ]

    return map_batches(
        to_keyed_documents(documents).select("doc_id", "content"),
        scan_batch,
        _MATCHES_SCHEMA,
        ["doc_id"],
    )


def patience_alignment(text: Sequence, template: Sequence) -> list[tuple[int, int]]:
    """Return the (text, template) index pairs of aligned words, in ascending order on both sides."""
    pairs = []
    gaps = [((-1, -1), (len(text), len(template)))]
    while gaps:
        before, after = gaps.pop()
        slices = (
            words[start + 1 : stop]
            for words, start, stop in zip((text, template), before, after)
        )
        anchors = [
            (before[0] + 1 + i, before[1] + 1 + j)
            for i, j in longest_increasing_subsequence(_find_anchors(*slices))
        ]
        if anchors:
            pairs += anchors
            subgaps = pairwise([before, *anchors, after])
            gaps += [
                (low, high)
                for low, high in subgaps
                if high[0] > low[0] + 1 and high[1] > low[1] + 1
            ]
    return sorted(pairs)


def longest_increasing_subsequence(
    pairs: Sequence[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Return the longest subsequence with strictly increasing second elements, using patience sorting."""
    pile_tops, chains = [], [None]
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        chains[pile + 1 : pile + 2] = [(pair, chains[pile])]
    subsequence, chain = [], chains[-1]
    while chain:
        pair, chain = chain
        subsequence.append(pair)
    return subsequence[::-1]


def _find_anchors(text: Sequence, template: Sequence) -> list[tuple[int, int]]:
    """Return index pairs of words unique on both sides, falling back to the rarest shared word's first occurrence."""
    text_counts = Counter(text)
    template_counts = Counter(template)
    template_positions = {
        word: pos
        for pos, word in enumerate(template)
        if template_counts[word] == text_counts[word] == 1
    }
    if template_positions:
        return [
            (pos, template_positions[word])
            for pos, word in enumerate(text)
            if word in template_positions
        ]
    shared_words = sorted(
        template_counts & text_counts,
        key=lambda word: text_counts[word] + template_counts[word],
    )
    return [(text.index(word), template.index(word)) for word in shared_words[:1]]


def _find_matches(
    text: np.ndarray, template: _EncodedTemplate
) -> Iterator[tuple[int, _Match]]:
    """Align the template with text windows that contain enough of its words, and yield (score, match) pairs."""
    if not np.isin(list(template.required), text).all():
        return
    template_size = len(template.words)
    hits = np.flatnonzero(template.counts[text])
    max_span = _MAX_SPAN_FACTOR * template_size
    next_start = 0
    first_hits = hits[: len(hits) - template.needs + 1]
    last_hits = hits[template.needs - 1 :]
    for start in first_hits[last_hits - first_hits < max_span].tolist():
        if start < next_start:
            continue
        window = text[start : start + max_span]
        overlap = np.minimum(
            np.bincount(window, minlength=len(template.counts)), template.counts
        ).sum()
        # Skip ahead: sliding the window by one word adds at most one missing template word.
        next_start = start + template.needs - overlap
        # Try a template-sized window first, because a second copy right after it would make the anchors non-unique.
        for length in (template_size, max_span) if overlap >= template.needs else ():
            pairs = patience_alignment(window[:length].tolist(), template.words)
            if len(pairs) >= template.needs and template.required <= {
                template.words[pos] for _, pos in pairs
            }:
                first = start + pairs[0][0]
                n_words = pairs[-1][0] - pairs[0][0] + 1
                yield 3 * len(pairs) - template_size - n_words, _Match(
                    template.license, len(pairs) / template_size, first, n_words
                )
                if len(pairs) == n_words == template_size:
                    next_start = first + template_size
                    break


def _drop_overlapping_matches(scored_matches: list[tuple[int, _Match]]) -> list[_Match]:
    covered_positions, selected_matches = set(), []
    for _, match in sorted(
        scored_matches, key=lambda entry: (-entry[0], entry[1].first_word)
    ):
        span = range(match.first_word, match.first_word + match.n_words)
        if covered_positions.isdisjoint(span):
            covered_positions.update(span)
            selected_matches.append(match)
    return selected_matches
