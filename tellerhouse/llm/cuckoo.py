"""A vectorised cuckoo filter (Fan, Andersen, Kaminsky and Mitzenmacher, 2014)."""

from __future__ import annotations

import numpy as np

from tellerhouse.llm.arrays import mix64

_SLOTS_PER_BUCKET = 4
_MIN_BUCKETS = 16
_MAX_KICKS = 500
_TARGET_LOAD = 0.8


class FilterOverflowError(Exception):
    """An insert found no free slot. The filter lost entries and must be rebuilt from its keys."""


class CuckooFilter:
    """Stores 16-bit fingerprints of 64-bit keys, each in one of two candidate buckets.

    Lookups have no false negatives and a false positive rate of about 1 in 10,000.
    """

    def __init__(self, num_buckets: int = _MIN_BUCKETS):
        self.table = np.zeros((num_buckets, _SLOTS_PER_BUCKET), "<u2")

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        cuckoo = cls()
        cuckoo.table = np.frombuffer(data, "<u2").reshape(-1, _SLOTS_PER_BUCKET).copy()
        return cuckoo

    @classmethod
    def holding(cls, keys: np.ndarray) -> CuckooFilter:
        """Build a filter with spare capacity from distinct keys, doubling its size on overflow."""
        num_buckets = max(
            _MIN_BUCKETS,
            1 << int(len(keys) / _SLOTS_PER_BUCKET / _TARGET_LOAD).bit_length(),
        )
        while True:
            try:
                cuckoo = cls(num_buckets)
                cuckoo.insert(keys)
                return cuckoo
            except FilterOverflowError:
                num_buckets *= 2

    def to_bytes(self) -> bytes:
        return self.table.tobytes()

    def contains(self, keys: np.ndarray) -> np.ndarray:
        return self._find(keys) >= 0

    def insert(self, keys: np.ndarray) -> None:
        """Add one entry per key. Each bucket accepts one per round, evicting another if full."""
        fingerprints, buckets = self._address(keys)
        rng = np.random.default_rng(0)
        for _ in range(_MAX_KICKS):
            if not len(fingerprints):
                return
            targets, first_indices = np.unique(buckets, return_index=True)
            is_free = self.table[targets] == 0
            slots = np.where(
                is_free.any(1),
                is_free.argmax(1),
                rng.integers(_SLOTS_PER_BUCKET, size=len(is_free)),
            )
            fingerprints[first_indices], self.table[targets, slots] = (
                self.table[targets, slots],
                fingerprints[first_indices],
            )
            is_pending = fingerprints != 0
            fingerprints = fingerprints[is_pending]
            buckets = self._other(buckets[is_pending], fingerprints)
            if len(fingerprints) > self.table.size:
                break
        raise FilterOverflowError

    def delete(self, keys: np.ndarray) -> None:
        """Remove one entry per key. Only keys that were inserted may be deleted."""
        while len(keys):
            slots, first_indices = np.unique(self._find(keys), return_index=True)
            if slots[0] < 0:
                raise KeyError("The filter does not hold a key that is to be deleted")
            self.table.flat[slots] = 0
            keys = np.delete(keys, first_indices)

    def signatures(self, keys: np.ndarray) -> np.ndarray:
        """Return a signature per key. Keys that collide in this filter share a signature."""
        fingerprints, buckets = self._address(keys)
        return (
            np.minimum(buckets, self._other(buckets, fingerprints)) << 16 | fingerprints
        )

    def _find(self, keys: np.ndarray) -> np.ndarray:
        fingerprints, primary_buckets = self._address(keys)
        slots = np.full(len(keys), -1)
        for buckets in (primary_buckets, self._other(primary_buckets, fingerprints)):
            matches = self.table[buckets] == fingerprints[:, None]
            slots = np.where(
                matches.any(1), buckets * _SLOTS_PER_BUCKET + matches.argmax(1), slots
            )
        return slots

    def _address(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes = mix64(keys)
        fingerprints = np.maximum(hashes >> 48, 1).astype(np.uint16)
        return fingerprints, (hashes % len(self.table)).astype(np.int64)

    def _other(self, buckets: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        return buckets ^ (mix64(fingerprints) % len(self.table)).astype(np.int64)


def probe_and_insert(keys: np.ndarray, batch_size: int = 4096) -> np.ndarray:
    """Probe keys against an auto-resizing filter, inserting misses, and return the hit mask."""
    seen = CuckooFilter()
    hits = np.zeros(len(keys), bool)
    for start in range(0, len(keys), batch_size):
        end = start + batch_size
        batch = keys[start:end]
        _, first_indices = np.unique(seen.signatures(batch), return_index=True)
        hits[start:end] = True
        hits[start + first_indices] = seen.contains(batch[first_indices])
        try:
            seen.insert(batch[~hits[start:end]])
        except FilterOverflowError:
            seen = CuckooFilter.holding(np.unique(keys[:end]))
    return hits
