"""Bounded-memory suffix sorting within a single task.

The construction follows Kärkkäinen, "Fast BWT in small space by blockwise suffix sorting" (2007).
"""

from collections.abc import Iterator

import numpy as np

PERIOD = 64
# A difference cover: every residue modulo PERIOD is the difference of two of these values.
DIFFERENCE_COVER = np.array([0, 1, 2, 5, 14, 16, 34, 42, 59])

_WORD_BYTES = 8


def get_substring_view(text: bytes, length: int) -> np.ndarray:
    """Return a zero-padded sliding window view of the `length` bytes at each offset of the text."""
    return np.ndarray(len(text), f"S{length}", text + bytes(length), strides=(1,))


def sort_suffixes_by_prefix(text: bytes, starts: np.ndarray, depth: int) -> np.ndarray:
    """Sort the suffixes at `starts` by their first `depth` bytes."""
    return _build_prefix_order(_get_word_view(text, depth), starts, depth).suffixes


def sort_suffixes_in_buckets(
    text: bytes, starts: np.ndarray, bucket_size: int
) -> Iterator[np.ndarray]:
    """Yield the suffixes at `starts` in lexicographic order, in buckets of about `bucket_size`.

    At most `PERIOD` bytes of each suffix are read, regardless of the length of any common prefix.
    """
    words = _get_word_view(text, PERIOD)
    sample = _DifferenceCoverSample(words, len(text))
    prefixes = words[starts].astype(np.uint64)
    bucket_ids = np.searchsorted(
        np.unique(np.sort(prefixes)[bucket_size::bucket_size]), prefixes, side="right"
    )
    for bucket_id in np.flatnonzero(np.bincount(bucket_ids)):
        order = _build_prefix_order(words, starts[bucket_ids == bucket_id], PERIOD)
        while len(order.tied):
            order.split(sample.compare(order.suffixes[order.tied], order.pivots()))
        yield order.suffixes


class _PartialOrder:
    """Suffixes that are sorted except within groups of unresolved ties. `tied` holds the indices in those groups."""

    def __init__(self, suffixes: np.ndarray) -> None:
        self.suffixes = suffixes.astype(np.int64)
        self.opens_group = np.zeros(len(suffixes) + 1, bool)
        self.opens_group[[0, -1]] = True
        self.tied = np.arange(len(suffixes))

    def split(self, keys: np.ndarray) -> None:
        """Sort each group by `keys` (one per index in `tied`) and split it where the keys differ."""
        tied = self.tied
        is_group_start = self.opens_group[self.tied]
        group_ids = np.cumsum(is_group_start)
        is_unsorted = np.zeros(group_ids[-1] + 1, bool)
        is_unsorted[group_ids[1:][(keys[1:] < keys[:-1]) & ~is_group_start[1:]]] = True
        to_sort = np.flatnonzero(is_unsorted[group_ids])
        key_order = to_sort[np.argsort(keys[to_sort])]
        source_indices = key_order[
            np.sort(group_ids[key_order] << 32 | np.arange(len(to_sort))) & 0xFFFFFFFF
        ]
        self.suffixes[tied[to_sort]], keys[to_sort] = (
            self.suffixes[tied[source_indices]],
            keys[source_indices],
        )
        is_group_start[1:] |= keys[1:] != keys[:-1]
        self.opens_group[tied] = is_group_start
        self.tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]

    def pivots(self) -> np.ndarray:
        """Pick a random pivot suffix per group and return it for each index in `tied`."""
        group_starts = np.flatnonzero(self.opens_group[self.tied])
        group_sizes = np.diff(group_starts, append=len(self.tied))
        pivot_indices = group_starts + np.random.default_rng(len(self.tied)).integers(
            group_sizes
        )
        return np.repeat(self.suffixes[self.tied[pivot_indices]], group_sizes)


class _DifferenceCoverSample:
    """Ranks of the suffixes that start in the difference cover, used to break ties after the first `PERIOD` bytes."""

    def __init__(self, words: np.ndarray, size: int) -> None:
        residues = np.arange(PERIOD)
        in_cover = np.isin(np.add.outer(residues, residues) % PERIOD, DIFFERENCE_COVER)
        self._shifts = (in_cover[:, None] & in_cover).argmax(axis=2)
        self._columns = np.searchsorted(DIFFERENCE_COVER, residues)
        self._size = size

        starts = np.add.outer(np.arange(0, size, PERIOD), DIFFERENCE_COVER).ravel()
        order = _build_prefix_order(words, starts[starts < size], PERIOD)
        self._ranks = np.zeros(len(starts), np.int32)
        depth = PERIOD
        while True:
            self._ranks[self._index(order.suffixes)] = np.cumsum(order.opens_group[:-1])
            if not len(order.tied):
                break
            order.split(self._rank(order.suffixes[order.tied] + depth))
            depth *= 2

    def compare(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare pairs of suffixes whose first `PERIOD` bytes are equal, returning -1, 0 or 1.

        Both suffixes are shifted by the same offset into the difference cover and compared by rank.
        """
        shifts = self._shifts[left % PERIOD, right % PERIOD]
        return np.sign(self._rank(left + shifts) - self._rank(right + shifts))

    def _rank(self, starts: np.ndarray) -> np.ndarray:
        """Look up ranks. They decrease past the end of the text, so a suffix sorts before any it is a prefix of."""
        return np.where(
            starts < self._size,
            self._ranks.take(self._index(starts), mode="clip"),
            self._size - starts,
        )

    def _index(self, starts: np.ndarray) -> np.ndarray:
        return starts // PERIOD * len(DIFFERENCE_COVER) + self._columns[starts % PERIOD]


def _get_word_view(text: bytes, depth: int) -> np.ndarray:
    """View the eight bytes at each offset, up to `depth` past the end, as big-endian integers to keep sort order."""
    return np.ndarray(
        len(text) + depth, ">u8", text + bytes(depth + _WORD_BYTES), strides=(1,)
    )


def _build_prefix_order(
    words: np.ndarray, starts: np.ndarray, depth: int
) -> _PartialOrder:
    order = _PartialOrder(starts)
    for offset in range(0, depth, _WORD_BYTES):
        if len(order.tied):
            order.split(words[order.suffixes[order.tied] + offset].astype(np.uint64))
    return order
