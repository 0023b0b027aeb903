"""Word shingle sets and similarity join signatures. Any two similar sets share at least one signature."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from tillhouse.llm.batches import (
    NOT_SPACE,
    TextBuffer,
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)

PROFILE_SCHEMA = "struct<n_shingles: bigint, digest: binary, probes: array<struct<spare: int, signatures: array<bigint>>>>"
# A set is partitioned into this many parts per shingle by which a similar set may differ, plus SPARE_PARTS.
PARTS_PER_DIFFERENCE, SPARE_PARTS = 1.4, 16


class ShingleSets(NamedTuple):
    """Sorted, distinct 64-bit shingle hashes per text. The set for text i is hashes[offsets[i]:offsets[i + 1]]."""

    hashes: np.ndarray
    offsets: np.ndarray

    def to_arrow(self) -> pa.Array:
        return pa.ListArray.from_arrays(self.offsets, self.hashes.view(np.int64))


def shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Hash each text's `width`-word shingles, lowercasing A-Z. A shorter text with any words yields one shingle."""
    lowercased = TextBuffer(texts, lower=True)
    words = lowercased.words(NOT_SPACE)
    word_counts = np.diff(words.offsets)
    # Zero-pad each text's word hashes so that a short text still forms a complete shingle.
    padded_offsets = lengths_to_offsets(word_counts + width)
    padded_hashes = np.zeros(padded_offsets[-1] + width, np.uint64)
    padded_hashes[concat_ranges(padded_offsets[:-1], word_counts)] = lowercased.hashes(
        words
    )
    ngrams = padded_hashes[: padded_offsets[-1]]
    for shift in range(1, width):
        ngrams = mix64(ngrams) + padded_hashes[shift : padded_offsets[-1] + shift]

    lengths = np.where(word_counts > 0, np.maximum(word_counts - width + 1, 1), 0)
    hashes = mix64(ngrams[concat_ranges(padded_offsets[:-1], lengths)])
    offsets = lengths_to_offsets(lengths)
    for start, stop in zip(offsets, offsets[1:]):
        hashes[start:stop].sort()
    distinct_mask = np.ones(len(hashes) + 1, bool)
    distinct_mask[1:-1] = hashes[1:] != hashes[:-1]
    distinct_mask[offsets] = True
    return ShingleSets(
        hashes[distinct_mask[:-1]], lengths_to_offsets(distinct_mask[:-1])[offsets]
    )


def build_profiles(sets: ShingleSets, threshold_pct: int) -> pa.Array:
    """Return each set's size, its 128-bit digest, and one probe per candidate size class.

    Sets with a Jaccard similarity of at least t = `threshold_pct` percent differ in at most d = size * (100 - t) / t
    shingles, using either set's size. A probe hash-partitions a set's shingles into more than d parts, a fixed number
    per size class, and uses the sum of each non-empty part as a signature (Deng, Li, Wen and Feng, PVLDB 2015).
    Similar sets differ in at most d signatures, which allows prefix filtering: under any global signature order, each
    can skip its last `spare` signatures and they still share one. A probe with at most d non-empty parts also gets a
    fallback signature for its size class.
    """
    sizes = np.diff(sets.offsets)
    max_class = np.frexp(sizes)[1]
    min_class = np.frexp(-(-sizes * threshold_pct // 100))[1]
    probe_offsets = lengths_to_offsets(
        np.where(sizes > 0, max_class - min_class + 1, 0)
    )
    set_ids = offsets_to_segment_ids(probe_offsets)
    size_class = concat_ranges(min_class, np.diff(probe_offsets))
    max_size = (1 << size_class) - 1
    max_differences = (
        np.minimum(sizes[set_ids], max_size) * (100 - threshold_pct) // threshold_pct
    )
    n_parts = (
        PARTS_PER_DIFFERENCE * max_size * (100 - threshold_pct) / threshold_pct
    ).astype(np.int64) + SPARE_PARTS

    part_offsets = lengths_to_offsets(n_parts + 1)
    hashes = sets.hashes[concat_ranges(sets.offsets[set_ids], sizes[set_ids])]
    part_ids = (hashes >> np.uint64(32)).view(np.int64) * np.repeat(
        n_parts, sizes[set_ids]
    ) >> 32
    sums = np.zeros(part_offsets[-1], np.uint64)
    np.add.at(
        sums,
        part_ids + np.repeat(part_offsets[:-1], sizes[set_ids]),
        hashes | np.uint64(1),
    )
    sums[part_offsets[1:] - 1] = (
        np.diff(lengths_to_offsets(sums != 0)[part_offsets]) <= max_differences
    )

    signatures = mix64(
        sums + np.repeat(mix64(size_class.view(np.uint64)), n_parts + 1)
    )[sums != 0]
    signature_offsets = lengths_to_offsets(sums != 0)[part_offsets]
    n_spare = np.maximum(np.diff(signature_offsets) - max_differences - 1, 0).astype(
        np.int32
    )
    signature_lists = pa.ListArray.from_arrays(
        signature_offsets, signatures.view(np.int64)
    )
    probes = pa.ListArray.from_arrays(
        probe_offsets,
        pa.StructArray.from_arrays([n_spare, signature_lists], ["spare", "signatures"]),
    )
    digests = [
        xxhash.xxh3_128_digest(sets.hashes[start:stop])
        for start, stop in zip(sets.offsets, sets.offsets[1:])
    ]
    fields = [sizes, pa.array(digests, pa.binary()), probes]
    return pa.StructArray.from_arrays(fields, ["n_shingles", "digest", "probes"])
