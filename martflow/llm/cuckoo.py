"""Cuckoo filter for approximate membership tests on 64-bit hashes, with support for deletion.

See Fan, Andersen, Kaminsky and Mitzenmacher, "Cuckoo Filter: Practically Better Than Bloom"
(CoNEXT 2014).
"""

from __future__ import annotations

import math
import random

import numpy as np

_BUCKET_SLOTS = 4
_MAX_LOAD = 0.9
_MAX_EVICTIONS = 500
_SLOT = np.dtype("<u2")
_EMPTY_SLOT = 0


class FilterFullError(Exception):
    """An insert hit the eviction limit. The filter has lost a member and must be rebuilt."""


class CuckooFilter:
    """Stores a 16-bit fingerprint of each member in one of two buckets.

    There are no false negatives, and the false positive rate is about 1 in 10,000.
    """

    def __init__(self, slots: np.ndarray) -> None:
        self._slots = slots

    @classmethod
    def of(cls, hashes: np.ndarray) -> CuckooFilter:
        """Build the smallest filter that fits all the hashes."""
        min_buckets = max(1, math.ceil(len(hashes) / (_BUCKET_SLOTS * _MAX_LOAD)))
        num_buckets = 1 << (min_buckets - 1).bit_length()
        while True:
            cuckoo_filter = cls(np.zeros((num_buckets, _BUCKET_SLOTS), _SLOT))
            try:
                cuckoo_filter.add(hashes)
                return cuckoo_filter
            except FilterFullError:
                num_buckets *= 2

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        """Deserialize a filter from the output of ``to_bytes``."""
        return cls(np.frombuffer(data, _SLOT).reshape(-1, _BUCKET_SLOTS).copy())

    def to_bytes(self) -> bytes:
        """Serialize the slots in bucket order."""
        return self._slots.tobytes()

    def may_contain(self, hashes: np.ndarray) -> np.ndarray:
        """Test each hash for membership. False means it is definitely absent."""
        fingerprints, primary, alternate = self._places(hashes)
        probes = fingerprints.astype(_SLOT)[:, None]
        return (
            (self._slots[primary] == probes) | (self._slots[alternate] == probes)
        ).any(axis=1)

    def add(self, hashes: np.ndarray) -> None:
        """Insert hashes that are not yet members. Raise ``FilterFullError`` if one does not fit."""
        rng = random.Random(0)
        for fingerprint, primary, bucket in zip(
            *(array.tolist() for array in self._places(hashes))
        ):
            if self._replace(primary, _EMPTY_SLOT, fingerprint):
                continue
            for _ in range(_MAX_EVICTIONS):
                if self._replace(bucket, _EMPTY_SLOT, fingerprint):
                    break
                evicted = int(rng.choice(self._slots[bucket]))
                self._replace(bucket, evicted, fingerprint)
                fingerprint = evicted
                bucket = self._other_bucket(bucket, evicted)
            else:
                raise FilterFullError

    def remove(self, hashes: np.ndarray) -> None:
        """Remove existing members. Passing a non-member may delete a colliding fingerprint."""
        for fingerprint, *buckets in zip(
            *(array.tolist() for array in self._places(hashes))
        ):
            if not any(
                self._replace(bucket, fingerprint, _EMPTY_SLOT) for bucket in buckets
            ):
                raise KeyError("only members can be removed from a cuckoo filter")

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        fingerprints = np.maximum(hashes >> 48 & 0xFFFF, 1)
        primary = hashes & (len(self._slots) - 1)
        return fingerprints, primary, self._other_bucket(primary, fingerprints)

    def _other_bucket(self, bucket, fingerprint):
        return bucket ^ (fingerprint * 0x5BD1E995 >> 8 & (len(self._slots) - 1))

    def _replace(self, bucket: int, old: int, new: int) -> bool:
        slots = self._slots[bucket].tolist()
        if old in slots:
            self._slots[bucket, slots.index(old)] = new
        return old in slots
