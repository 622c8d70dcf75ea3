"""A vectorized cuckoo filter for 64-bit keys (Fan, Andersen, Kaminsky and Mitzenmacher, 2014).

Each key is stored as a 16-bit fingerprint in one of two buckets. The filter has no false negatives and a
false positive rate of about 1 in 8,000. Unlike a Bloom filter, it supports deletion. Resizing requires
the original keys, because bucket positions in a larger table cannot be derived from fingerprints.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from pitwall.llm.shingles import mix64

_SLOTS_PER_BUCKET = 4
_EMPTY_SLOT = 0
_MAX_EVICTIONS = 500
# Maximum load factor of a new filter, and the load factor above which an insert overflows.
_STARTING_LOAD, _MOST_LOAD = 0.75, 0.95


class FilterOverflowError(Exception):
    """Raised when keys do not fit in a filter. Existing keys may have been lost, so it must be rebuilt."""


class CuckooFilter:
    def __init__(self, slots: np.ndarray):
        self._buckets = slots.reshape(-1, _SLOTS_PER_BUCKET)

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        return cls(np.frombuffer(data, "<u2").copy())

    @classmethod
    def holding(cls, keys: np.ndarray) -> CuckooFilter:
        return cls.fill_new(len(keys), lambda new_filter: new_filter.insert(keys))[0]

    @classmethod
    def fill_new[R](
        cls, n_keys: int, fill: Callable[[CuckooFilter], R]
    ) -> tuple[CuckooFilter, R]:
        """Run `fill` on an empty filter sized for `n_keys`, retrying with double the capacity on overflow."""
        n_buckets = 1 << int(n_keys / _STARTING_LOAD / _SLOTS_PER_BUCKET).bit_length()
        while True:
            new_filter = cls(np.zeros(n_buckets * _SLOTS_PER_BUCKET, "<u2"))
            try:
                return new_filter, fill(new_filter)
            except FilterOverflowError:
                n_buckets *= 2

    def to_bytes(self) -> bytes:
        return self._buckets.tobytes()

    def __len__(self) -> int:
        return int(np.count_nonzero(self._buckets))

    def contains(self, keys: np.ndarray) -> np.ndarray:
        return self._slots_of(keys) >= 0

    def insert(self, keys: np.ndarray) -> None:
        """Insert distinct keys that are not yet in the filter, including any that are false positives."""
        if len(self) + len(keys) > _MOST_LOAD * self._buckets.size:
            raise FilterOverflowError
        fingerprints, buckets = self._locate(keys)
        rng = np.random.default_rng(0)
        for _ in range(_MAX_EVICTIONS):
            if not len(fingerprints):
                return
            # Place one fingerprint per bucket, evicting a random entry if the bucket is full.
            selected = np.unique(buckets, return_index=True)[1]
            free = self._buckets[buckets[selected]] == _EMPTY_SLOT
            slots = np.where(
                free.any(axis=1),
                free.argmax(axis=1),
                rng.integers(_SLOTS_PER_BUCKET, size=len(selected)),
            )
            positions = buckets[selected], slots
            fingerprints[selected], self._buckets[positions] = (
                self._buckets[positions],
                fingerprints[selected],
            )
            pending = fingerprints != _EMPTY_SLOT
            fingerprints, buckets = fingerprints[pending], self._other(
                fingerprints[pending], buckets[pending]
            )
        raise FilterOverflowError

    def offer(self, keys: np.ndarray) -> np.ndarray:
        """Insert each key unless the filter matches it by the time it is processed. Return a mask of those hits."""
        hits = np.zeros(len(keys), bool)
        pending = np.arange(len(keys))
        buckets = self._locate(keys)[1]
        while len(pending):
            hits[pending] = self.contains(keys[pending])
            pending = pending[~hits[pending]]
            # Duplicate keys share a bucket, so one is inserted first and the rest are detected as hits.
            first_indices = np.unique(buckets[pending], return_index=True)[1]
            self.insert(keys[pending[first_indices]])
            pending = np.delete(pending, first_indices)
        return hits

    def delete(self, keys: np.ndarray) -> None:
        """Delete distinct, previously inserted keys. Deleting a false positive removes another key's fingerprint."""
        while len(keys):
            slots, first_indices = np.unique(self._slots_of(keys), return_index=True)
            if slots[0] < 0:
                raise KeyError("the filter doesn't hold all of these keys")
            self._buckets.flat[slots] = _EMPTY_SLOT
            keys = np.delete(keys, first_indices)

    def _locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's fingerprint and primary bucket."""
        hashes = mix64(keys.view(np.uint64))
        fingerprints = (hashes >> np.uint64(32)) % np.uint64(0xFFFF) + np.uint64(1)
        return fingerprints.astype("<u2"), hashes.view(np.int64) & (
            len(self._buckets) - 1
        )

    def _other(self, fingerprints: np.ndarray, buckets: np.ndarray) -> np.ndarray:
        """Return each fingerprint's alternate bucket, given either of its two buckets."""
        return buckets ^ (
            mix64(fingerprints.astype(np.uint64)).view(np.int64)
            & (len(self._buckets) - 1)
        )

    def _slots_of(self, keys: np.ndarray) -> np.ndarray:
        """Return the flat slot index of each key's fingerprint, or -1 if it is absent."""
        fingerprints, primary_buckets = self._locate(keys)
        slots = np.full(len(keys), -1)
        for buckets in (self._other(fingerprints, primary_buckets), primary_buckets):
            matches = self._buckets[buckets] == fingerprints[:, None]
            slots = np.where(
                matches.any(axis=1),
                buckets * _SLOTS_PER_BUCKET + matches.argmax(axis=1),
                slots,
            )
        return slots
