"""A compact cuckoo filter (Fan et al., 2014) over digests, with deletion and no false negatives."""

import math
from collections.abc import Sequence
from typing import Self

SLOTS_PER_BUCKET = 4
MAX_KICKS = 500

_SLOT_BYTES = 2
_EMPTY_SLOT = 0
# An odd multiplier that distributes fingerprints across all buckets.
_HASH_MULTIPLIER = 0x5BD1E995


class CuckooFilter:
    """Stores each digest as a 16-bit fingerprint in one of two candidate buckets.

    The false positive rate is about 1 in 8,000. Digests must be at least 16 uniformly random bytes.
    """

    def __init__(self, data: bytes) -> None:
        self._slots = memoryview(bytearray(data)).cast("H")
        self._mask = len(self._slots) // SLOTS_PER_BUCKET - 1

    @classmethod
    def holding(cls, digests: Sequence[bytes]) -> Self:
        """Build a filter from ``digests`` with a load factor of at most 0.5."""
        num_buckets = 1 << math.ceil(
            math.log2(max(2 * len(digests) / SLOTS_PER_BUCKET, 2))
        )
        while True:
            cuckoo_filter = cls(bytes(num_buckets * SLOTS_PER_BUCKET * _SLOT_BYTES))
            if all(map(cuckoo_filter.add, digests)):
                return cuckoo_filter
            num_buckets *= 2

    def __bytes__(self) -> bytes:
        return self._slots.tobytes()

    def _partner(self, bucket: int, fingerprint: int) -> int:
        return (bucket ^ fingerprint * _HASH_MULTIPLIER) & self._mask

    def _address(self, digest: bytes) -> tuple[int, int]:
        fingerprint = int.from_bytes(digest[:8]) % 0xFFFF + 1
        return int.from_bytes(digest[8:16]) & self._mask, fingerprint

    def _find(self, bucket: int, fingerprint: int, target: int) -> int | None:
        """Return the first slot containing ``target`` in either candidate bucket, or None."""
        for candidate in (bucket, self._partner(bucket, fingerprint)):
            for slot in range(
                candidate * SLOTS_PER_BUCKET, (candidate + 1) * SLOTS_PER_BUCKET
            ):
                if self._slots[slot] == target:
                    return slot
        return None

    def __contains__(self, digest: bytes) -> bool:
        bucket, fingerprint = self._address(digest)
        return self._find(bucket, fingerprint, fingerprint) is not None

    def add(self, digest: bytes) -> bool:
        """Insert a digest and return whether it succeeded.

        On overflow, a fingerprint is lost and the filter must be rebuilt.
        """
        bucket, fingerprint = self._address(digest)
        for kick in range(MAX_KICKS):
            if (free_slot := self._find(bucket, fingerprint, _EMPTY_SLOT)) is not None:
                self._slots[free_slot] = fingerprint
                return True
            victim = bucket * SLOTS_PER_BUCKET + (fingerprint + kick) % SLOTS_PER_BUCKET
            fingerprint, self._slots[victim] = self._slots[victim], fingerprint
            bucket = self._partner(bucket, fingerprint)
        return False

    def remove(self, digest: bytes) -> None:
        """Remove a previously added digest."""
        bucket, fingerprint = self._address(digest)
        if (slot := self._find(bucket, fingerprint, fingerprint)) is None:
            raise KeyError(digest)
        self._slots[slot] = _EMPTY_SLOT
