"""Cuckoo filters (Fan, Andersen, Kaminsky and Mitzenmacher, CoNEXT 2014), vectorized over arrays of 64-bit hashes."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np

from tillhouse.llm.batches import mix64, lengths_to_offsets

SLOTS_PER_BUCKET = 4
MAX_KICKS = 500
BUILD_LOAD_FACTOR = 0.8


class FilterFullError(Exception):
    """Raised when an insertion finds no free slot. The filter has lost entries and must be rebuilt."""


class CuckooFilter:
    """A probabilistic set with deletion support, no false negatives and a false positive rate of about 1 in 8,000."""

    def __init__(self, table: np.ndarray):
        self._table = table

    @classmethod
    def from_bytes(cls, content: bytes) -> CuckooFilter:
        return cls(np.frombuffer(content, "<u2").reshape(-1, SLOTS_PER_BUCKET).copy())

    @classmethod
    def holding(cls, hashes: np.ndarray) -> CuckooFilter:
        num_buckets = (
            1 << int(len(hashes) / (SLOTS_PER_BUCKET * BUILD_LOAD_FACTOR)).bit_length()
        )
        while True:
            cuckoo_filter = cls(np.zeros((num_buckets, SLOTS_PER_BUCKET), "<u2"))
            try:
                cuckoo_filter.insert(hashes)
            except FilterFullError:
                num_buckets *= 2
            else:
                return cuckoo_filter

    def to_bytes(self) -> bytes:
        return self._table.tobytes()

    def insert(self, hashes: np.ndarray) -> None:
        """Insert `hashes` in rounds. Each round stores one pending fingerprint per bucket, evicting an entry if full."""
        mask = np.uint64(len(self._table) - 1)
        fingerprints, buckets = _locate(hashes, mask)
        rng = np.random.default_rng(0)
        for _ in range(MAX_KICKS):
            bucket_ids, first_idx = np.unique(buckets, return_index=True)
            is_free = self._table[bucket_ids] == 0
            slots = np.where(
                is_free.any(axis=1),
                is_free.argmax(axis=1),
                rng.integers(SLOTS_PER_BUCKET, size=len(bucket_ids)),
            )
            self._table[bucket_ids, slots], fingerprints[first_idx] = (
                fingerprints[first_idx],
                self._table[bucket_ids, slots],
            )
            fingerprints, buckets = (
                fingerprints[fingerprints > 0],
                _alternate_bucket(buckets, fingerprints, mask)[fingerprints > 0],
            )
            if not len(fingerprints):
                return
        raise FilterFullError

    def delete(self, hashes: np.ndarray) -> None:
        """Remove one fingerprint for each hash. Only hashes that were inserted may be deleted."""
        mask = np.uint64(len(self._table) - 1)
        fingerprints, buckets = _locate(hashes, mask)
        while len(fingerprints):
            in_bucket = (self._table[buckets] == fingerprints[:, None]).any(axis=1)
            buckets = np.where(
                in_bucket, buckets, _alternate_bucket(buckets, fingerprints, mask)
            )
            bucket_ids, first_idx = np.unique(buckets, return_index=True)
            matches = self._table[bucket_ids] == fingerprints[first_idx, None]
            if not matches.any(axis=1).all():
                raise KeyError("a hash that was never inserted cannot be deleted")
            self._table[bucket_ids, matches.argmax(axis=1)] = 0
            fingerprints = np.delete(fingerprints, first_idx)
            buckets = np.delete(buckets, first_idx)


class ShardedFilters:
    """Per-shard filters concatenated into one array for batched lookups. Missing shards are treated as empty."""

    def __init__(self, filters: Mapping[int, bytes], shards: int):
        empty_bucket = bytes(2 * SLOTS_PER_BUCKET)
        buffers = [filters.get(shard, empty_bucket) for shard in range(shards)]
        self._table = np.frombuffer(b"".join(buffers), "<u2").reshape(
            -1, SLOTS_PER_BUCKET
        )
        self._offsets = lengths_to_offsets(
            np.array([len(buf) // len(empty_bucket) for buf in buffers])
        ).view(np.uint64)

    def contains(self, shards: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        starts = self._offsets[shards]
        mask = self._offsets[shards + 1] - starts - np.uint64(1)
        fingerprints, buckets = _locate(hashes, mask)
        candidates = (
            self._table[starts + buckets],
            self._table[starts + _alternate_bucket(buckets, fingerprints, mask)],
        )
        return (np.hstack(candidates) == fingerprints[:, None]).any(axis=1)


def _locate(hashes: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each hash's fingerprint and primary bucket. Fingerprints are never 0, which marks a free slot."""
    return np.maximum(hashes >> np.uint64(48), 1).astype("<u2"), hashes & mask


def _alternate_bucket(
    buckets: np.ndarray, fingerprints: np.ndarray, mask: np.ndarray
) -> np.ndarray:
    return (buckets ^ mix64(fingerprints.astype(np.uint64))) & mask
