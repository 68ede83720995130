"""Segment a batch of texts into pieces using suffix array matching.

Texts are split into *words* at boundaries that no piece can span, and the uncached words are concatenated. A binary
search in the suffix array of that text finds all occurrences of each piece at once. These occurrences are the lattice
edges. They are sorted by position and relaxed in a single pass, which records the last piece of the best path to
each position.

For a unigram model, the best path is the one with the highest score. BPE scores are merge priorities and are not
additive. However, a sequence of pieces is a BPE encoding if and only if every adjacent pair, encoded in isolation,
yields the same two pieces: the first merge across a boundary would also happen in the isolated pair. Only one edge
into each position is therefore valid, and the pass selects it. BPE splits off user-defined pieces before merging, so
edges that overlap them are dropped first.
"""

import math
from array import array
from collections.abc import Callable, Iterator, Sequence
from functools import cache, cached_property, lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from phaselens.llm.arrays import sizes_to_offsets, concat_ranges, find_runs
from phaselens.llm.batches import values
from phaselens.llm.piece_model import WORD_BOUNDARY_MARKER, PieceModel
from phaselens.llm.suffix_array import sort_suffixes_by_prefix, get_substring_view

# This byte never occurs in UTF-8, so it can terminate a word and sorts after every piece.
_END_SENTINEL = b"\xff"
_INDEX_BYTES = 1 << 18
_WORD_CACHE_SIZE = 400_000
_PAIR_CACHE_SIZE = 200_000
_ID_BYTES = 4

Edges = Iterator[tuple[int, int, int]]


class Segmenter:
    """Batch encoder that keeps bounded caches of words and piece pairs across batches."""

    def __init__(self, model: PieceModel) -> None:
        self._model = model
        pieces = sorted(model.ids)
        self._depth = max(map(len, pieces))
        self._lowest = np.array(pieces, f"S{self._depth}")
        self._highest = np.array(
            [piece.ljust(self._depth, _END_SENTINEL) for piece in pieces]
        )
        self._ids = np.array([model.ids[piece] for piece in pieces])
        self._sizes = np.array([len(piece) for piece in pieces])
        self._separable = np.ones(1 << 16, bool)
        self._separable[
            _pack_byte_pairs(np.frombuffer(_END_SENTINEL.join(pieces), np.uint8))
        ] = False
        self._separable &= _is_utf8_start_byte(np.arange(1 << 16))
        self._encoded: dict[bytes, bytes] = {}

    def encode(self, contents: Sequence[bytes]) -> pa.ListArray:
        """Return the piece ids of each text."""
        texts = [self._model.normalise(content) for content in contents]
        text, offsets = b"".join(texts), sizes_to_offsets([len(text) for text in texts])
        is_boundary = np.zeros(len(text) + 1, bool)
        is_boundary[1:-1] = self._separable[
            _pack_byte_pairs(np.frombuffer(text, np.uint8))
        ]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary).astype(np.int32)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(text)]
        words = pa.Array.from_buffers(
            pa.binary(), len(boundaries) - 1, buffers
        ).dictionary_encode()

        encoded = self._encode_words(values(words.dictionary).tolist()).take(
            words.indices
        )
        word_offsets = sizes_to_offsets(values(pc.binary_length(encoded))) // _ID_BYTES
        ids = np.frombuffer(encoded.buffers()[2], np.int32, word_offsets[-1])
        offsets = word_offsets[np.searchsorted(boundaries, offsets.astype(np.int32))]
        # Collapse consecutive unknown characters into a single unknown piece.
        unknown_positions = np.flatnonzero(ids == self._model.unknown_id)
        drop_positions = np.setdiff1d(
            unknown_positions[1:][np.diff(unknown_positions) == 1], offsets
        )
        return pa.ListArray.from_arrays(
            offsets - np.searchsorted(drop_positions, offsets),
            np.delete(ids, drop_positions),
        )

    def _encode_words(self, words: list[bytes]) -> pa.BinaryArray:
        """Return the packed piece ids of each word, encoding only the words that are not cached."""
        if len(self._encoded) > _WORD_CACHE_SIZE:
            self._encoded.clear()
        uncached = [word for word in words if word not in self._encoded]
        for start, stop in zip(
            *find_runs(np.cumsum([len(word) for word in uncached]) // _INDEX_BYTES)
        ):
            text = _END_SENTINEL + _END_SENTINEL.join(uncached[start:stop])
            relax_edges = (
                self._relax_by_merges if self._model.is_bpe else self._relax_by_scores
            )
            paths = self._paths(text, relax_edges(self._edges(text), len(text)))
            self._encoded.update(zip(reversed(uncached[start:stop]), paths))
        return pa.array(list(map(self._encoded.get, words)), pa.binary())

    def _edges(self, text: bytes) -> Edges:
        """Return (start, end, id) for each occurrence of a piece or unknown character, sorted by end, then start."""
        char_starts = np.flatnonzero(_is_utf8_start_byte(np.frombuffer(text, np.uint8)))
        suffixes = sort_suffixes_by_prefix(text, char_starts, self._depth)
        prefixes = get_substring_view(text, self._depth)[suffixes]
        lower_bounds = np.searchsorted(prefixes, self._lowest)
        counts = np.searchsorted(prefixes, self._highest, side="right") - lower_bounds
        starts, ids = suffixes[concat_ranges(lower_bounds, counts)], np.repeat(
            self._ids, counts
        )
        ends = starts + np.repeat(self._sizes, counts)

        char_ends = np.zeros(len(text), np.int64)
        char_ends[char_starts] = np.append(char_starts[1:], len(text))
        char_ends[starts[ends == char_ends[starts]]] = 0
        unknown_starts = np.flatnonzero(char_ends)
        starts, ends = np.append(starts, unknown_starts), np.append(
            ends, char_ends[unknown_starts]
        )
        ids = np.append(ids, np.full(len(unknown_starts), self._model.unknown_id))
        edge_order = np.argsort(ends << 32 | starts)
        if self._model.is_bpe and self._model.user_defined:
            edge_order = edge_order[
                self._spares_user_defined(starts, ends, ids)[edge_order]
            ]
        return zip(*(memoryview(column[edge_order]) for column in (starts, ends, ids)))

    def _spares_user_defined(
        self, starts: np.ndarray, ends: np.ndarray, ids: np.ndarray
    ) -> np.ndarray:
        """Return a mask selecting the leftmost-longest user-defined pieces and all edges that do not overlap them."""
        user_edges = np.flatnonzero(np.isin(ids, list(self._model.user_defined)))
        is_covered = np.zeros(ends.max(), bool)
        is_selected = np.zeros(len(ids), bool)
        for edge in user_edges[np.lexsort((-ends[user_edges], starts[user_edges]))]:
            if not is_covered[starts[edge]]:
                is_covered[starts[edge] : ends[edge]] = is_selected[edge] = True
        covered_cumsum = sizes_to_offsets(is_covered)
        return is_selected | (covered_cumsum[starts] == covered_cumsum[ends])

    def _relax_by_scores(self, edges: Edges, text_length: int) -> list[int]:
        scores = list(self._model.scores)
        learned_scores = [
            scores[piece_id]
            for piece_id in self._model.ids.values()
            if piece_id not in self._model.user_defined
        ]
        # Match SentencePiece's penalty for unknown characters and its bonus for user-defined pieces.
        scores[self._model.unknown_id] = min(learned_scores) - 10
        for piece_id in self._model.user_defined:
            n_bytes = len(
                self._model.surfaces[piece_id].replace(
                    b" ", WORD_BOUNDARY_MARKER.encode()
                )
            )
            scores[piece_id] = float(np.float32(0.1 * (n_bytes - 1)))
        best_scores = [0.0] + [-math.inf] * text_length
        last_ids = [None] * (text_length + 1)
        for start, end, piece_id in edges:
            if (path_score := best_scores[start] + scores[piece_id]) > best_scores[end]:
                best_scores[end], last_ids[end] = path_score, piece_id
        return last_ids

    def _relax_by_merges(self, edges: Edges, text_length: int) -> list[int]:
        last_ids = [self._model.unknown_id] + [None] * text_length
        is_valid_pair = self._stay_apart
        for start, end, piece_id in edges:
            if last_ids[end] is None and is_valid_pair(last_ids[start], piece_id):
                last_ids[end] = piece_id
        return last_ids

    def _paths(self, text: bytes, last_ids: list[int]) -> Iterator[bytes]:
        """Backtrack through the lattice and yield the packed piece ids of each word, from last word to first."""
        surfaces = self._model.surfaces
        unknown_id = self._model.unknown_id
        end, path = len(text), []
        while end:
            if (piece_id := last_ids[end]) != unknown_id:
                path.append(piece_id)
                end -= len(surfaces[piece_id])
            elif text[end - 1] == _END_SENTINEL[0]:
                yield array("i", path[::-1]).tobytes()
                end, path = end - 1, []
            else:
                start = next(
                    start
                    for start in reversed(range(end))
                    if _is_utf8_start_byte(text[start])
                )
                path += reversed(self._model.spell(text[start:end]))
                end = start

    @cached_property
    def _stay_apart(self) -> Callable[[int, int], bool]:
        return lru_cache(_PAIR_CACHE_SIZE)(_MergeRules(self._model).stay_apart)


class _MergeRules:
    """SentencePiece BPE merge rules: each step merges the two adjacent symbols that form the highest-scoring piece."""

    def __init__(self, model: PieceModel) -> None:
        self._model = model
        self._merges = cache(self._merges)

    def stay_apart(self, left_id: int, right_id: int) -> bool:
        """Return whether BPE builds both pieces without merging across their boundary. Ties go to the leftmost merge."""
        left_merges = self._merges(left_id)
        right_merges = self._merges(right_id)
        i = j = 0
        while right_merges:
            (left_priority, _, left_symbol), (right_priority, right_symbol, _) = (
                left_merges[i],
                right_merges[j],
            )
            boundary_priority = self._priority(left_symbol + right_symbol)
            if (
                boundary_priority > left_priority
                and boundary_priority >= right_priority
            ):
                break
            if left_priority == right_priority == -math.inf:
                return True
            i, j = (i + 1, j) if left_priority >= right_priority else (i, j + 1)
        return False

    def _merges(self, piece_id: int) -> list[tuple[float, bytes, bytes]]:
        """Return (next merge priority, first symbol, last symbol) for each step of building a piece.

        The list is empty if BPE cannot build the piece.
        """
        if piece_id == self._model.unknown_id or piece_id in self._model.user_defined:
            return [(-math.inf, _END_SENTINEL, _END_SENTINEL)]
        symbols = [
            character.encode() for character in self._model.surfaces[piece_id].decode()
        ]
        steps = []
        while True:
            priorities = [
                self._priority(left + right) for left, right in pairwise(symbols)
            ]
            max_priority = max(priorities, default=-math.inf)
            steps.append((max_priority, symbols[0], symbols[-1]))
            if max_priority == -math.inf:
                return steps if len(symbols) == 1 else []
            pos = priorities.index(max_priority)
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]

    def _priority(self, symbol: bytes) -> float:
        piece_id = self._model.ids.get(symbol)
        return -math.inf if piece_id is None else self._model.scores[piece_id]


def _is_utf8_start_byte(byte: np.ndarray | int) -> np.ndarray | bool:
    return byte & 0xC0 != 0x80


def _pack_byte_pairs(text: np.ndarray) -> np.ndarray:
    return text[:-1].astype(np.uint16) << 8 | text[1:]
