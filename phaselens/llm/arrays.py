"""NumPy utilities for sequences, runs and sliding windows."""

import numpy as np

# Odd multipliers from the SplitMix64 generator.
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `start, start + 1, ..., start + size - 1`."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def find_runs(sequence: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of the maximal runs of equal elements."""
    is_boundary = np.full(len(sequence) + 1, len(sequence) > 0)
    is_boundary[1:-1] = sequence[1:] != sequence[:-1]
    boundaries = is_boundary.nonzero()[0]
    return boundaries[:-1], boundaries[1:]


def lookup_sorted(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the index of each key in a sorted table, or `len(table)` for missing keys."""
    if not len(table):
        return np.zeros(keys.shape, np.int64)
    positions = np.searchsorted(table, keys)
    return np.where(table.take(positions, mode="clip") == keys, positions, len(table))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit integers."""
    values = values * _MIX_1
    values ^= values >> np.uint64(31)
    values *= _MIX_2
    return values


def hash_windows(tokens: np.ndarray, length: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of `length` tokens, built from two half-length window hashes."""
    hashes, width = tokens.astype(np.uint64), 1
    while width < length:
        step = min(width, length - width)
        hashes = mix64(hashes[:-step]) + hashes[step:]
        width += step
    return hashes


def find_minimisers(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the minimum hash in each sliding window, by upper 32 bits, taking the leftmost on ties.

    Identical windows select the same offset regardless of position, and adjacent windows usually select the same
    index (Schleimer, Wilkerson and Aiken, "Winnowing", SIGMOD 2003).
    """
    minima = hashes & ~_LOW_32_BITS_MASK | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while width < window_size:
        step = min(width, window_size - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width += step
    return (minima & _LOW_32_BITS_MASK).view(np.int64)
