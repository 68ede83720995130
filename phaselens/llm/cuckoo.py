"""Cuckoo filters over 64-bit hashes, updated in Python and probed by Spark expressions.

Based on Fan, Andersen, Kaminsky and Mitzenmacher, "Cuckoo filter: practically better than Bloom" (CoNEXT 2014).
Filters have no false negatives and a false positive rate of about 1 in 4,000.
"""

import random
from collections.abc import Sequence
from typing import Self

from pyspark.sql import Column
from pyspark.sql.functions import expr

BUCKET_SLOTS = 4

_EMPTY_SLOT = 0
_N_FINGERPRINTS = 2**15 - 1
_HASH_MULTIPLIER = 0x5BD1E995
_MAX_EVICTIONS = 500


def might_contain(slots: str, hash_col: str) -> Column:
    """Return a predicate testing whether the filter in column `slots` may contain the hash in column `hash_col`."""
    mask = f"(size({slots}) div {BUCKET_SLOTS} - 1)"
    fingerprint = f"(1 + pmod({hash_col}, {_N_FINGERPRINTS}))"
    bucket_hash = f"shiftright({hash_col}, 32)"
    buckets = (
        f"({bucket_hash} & {mask})",
        f"(({bucket_hash} ^ ({fingerprint} * {_HASH_MULTIPLIER})) & {mask})",
    )
    bucket_entries = (
        f"slice({slots}, CAST({bucket} * {BUCKET_SLOTS} + 1 AS int), {BUCKET_SLOTS})"
        for bucket in buckets
    )
    return expr(
        " OR ".join(
            f"array_contains({entries}, CAST({fingerprint} AS smallint))"
            for entries in bucket_entries
        )
    )


class CuckooFilter:
    """Cuckoo filter with a power-of-two bucket count, stored as a flat list of 15-bit fingerprints."""

    def __init__(self, slots: Sequence[int] = (_EMPTY_SLOT,) * BUCKET_SLOTS) -> None:
        self.slots = list(slots)
        self._mask = len(slots) // BUCKET_SLOTS - 1
        self._random = random.Random(0)

    @classmethod
    def of(cls, hashes: Sequence[int]) -> Self:
        """Build a filter from distinct hashes, with a load factor of at most 50%."""
        n_buckets = 1 << (2 * len(hashes) // BUCKET_SLOTS).bit_length()
        while True:
            cuckoo_filter = cls([_EMPTY_SLOT] * (n_buckets * BUCKET_SLOTS))
            if all(map(cuckoo_filter.insert, hashes)):
                return cuckoo_filter
            n_buckets *= 2

    def insert(self, hash_value: int) -> bool:
        """Insert a hash. Return False if the filter is full, in which case it has lost an entry and must be rebuilt."""
        fingerprint, bucket = self._locate(hash_value)
        if self._replace(bucket, _EMPTY_SLOT, fingerprint):
            return True
        for _ in range(_MAX_EVICTIONS):
            bucket = self._other(bucket, fingerprint)
            if self._replace(bucket, _EMPTY_SLOT, fingerprint):
                return True
            slot = bucket * BUCKET_SLOTS + self._random.randrange(BUCKET_SLOTS)
            fingerprint, self.slots[slot] = self.slots[slot], fingerprint
        return False

    def delete(self, hash_value: int) -> None:
        """Delete a previously inserted hash. Deleting any other hash may remove a colliding entry."""
        fingerprint, bucket = self._locate(hash_value)
        if not any(
            self._replace(candidate, fingerprint, _EMPTY_SLOT)
            for candidate in (bucket, self._other(bucket, fingerprint))
        ):
            raise KeyError(hash_value)

    def _locate(self, hash_value: int) -> tuple[int, int]:
        return 1 + hash_value % _N_FINGERPRINTS, hash_value >> 32 & self._mask

    def _other(self, bucket: int, fingerprint: int) -> int:
        return (bucket ^ fingerprint * _HASH_MULTIPLIER) & self._mask

    def _replace(self, bucket: int, old: int, new: int) -> bool:
        for slot in range(bucket * BUCKET_SLOTS, (bucket + 1) * BUCKET_SLOTS):
            if self.slots[slot] == old:
                self.slots[slot] = new
                return True
        return False
