"""Bin-pack documents into training sequences by pairing large pieces and placing small ones by best fit.

Pieces of equal length are interchangeable, so the packing plan for a corpus depends only on its histogram of piece
lengths. The sizes of the histogram and the plan are bounded by the sequence capacity, not by the corpus size. Spark
ranks the pieces within each length and joins them to the plan to get their placements.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import (
    TextBuffer,
    byte_slices,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)
from tillhouse.llm.corpus import wrap_rows_in_struct
from tillhouse.llm.tokens import BATCH_BYTES, make_encoder_provider
from tillhouse.operators.ranking import running_totals
from tillhouse.session import checkpoint

PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


class Placement(NamedTuple):
    """Assigns equal-length pieces, starting at `first_rank`, to consecutive sequences in groups of `per_sequence`."""

    piece_length: int
    first_rank: int
    pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def token_pieces(
    docs: DataFrame, tokenizer: str, eos_id: int, capacity: int
) -> DataFrame:
    """Tokenize each document, append `eos_id`, and split the result into pieces only if it exceeds `capacity`.

    Returns one row per piece: `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length`, and
    `ids` as little-endian uint32 values. Null or empty text yields one piece containing only `eos_id`. Each row is
    treated as a separate document, even if its ID is null or duplicated. Other columns are not read.
    """
    get_encoder = make_encoder_provider(docs.sparkSession, tokenizer)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_offset = 0
            for texts in byte_slices(batch["text"], BATCH_BYTES):
                token_ids, counts = get_encoder().encode(TextBuffer(texts))
                token_ids = np.insert(token_ids, np.cumsum(counts), eos_id).astype(
                    "<u4", copy=False
                )
                yield _split_into_pieces(
                    batch["doc_id"].slice(row_offset, len(texts)),
                    token_ids,
                    counts + 1,
                    capacity,
                )
                row_offset += len(texts)

    return docs.selectExpr("CAST(doc_id AS bigint) AS doc_id", "text").mapInArrow(
        tokenize_and_split, PIECES_SCHEMA
    )


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each row of `pieces` (`doc_id`, `piece`, `length`) a `sequence_id` and an `offset` in that sequence.

    Sequences are numbered from 0 and filled contiguously. Pieces of equal length are placed in `doc_id`, `piece`
    order, nulls first; duplicate rows are placed separately. Other columns are preserved; existing `sequence_id` and
    `offset` columns are overwritten. Empty input returns no rows. Raises ValueError if a length is null or not
    between 1 and `capacity`.
    """
    rows = checkpoint(
        wrap_rows_in_struct(
            pieces, "doc_id", "piece", "length", "monotonically_increasing_id() AS tie"
        )
    )
    histogram = rows.groupBy(
        F.expr(f"IF(length BETWEEN 1 AND {capacity}, length, 0)")
    ).count()
    plan = np.array(
        plan_sequences(dict(histogram.collect()), capacity), np.int64
    ).reshape(-1, len(Placement._fields))
    placements = pieces.sparkSession.createDataFrame(
        pa.table(list(plan.T), names=Placement._fields)
    )

    ranked_df = running_totals(
        rows, ["doc_id", "piece", "tie"], within=["length"], rank="1"
    )
    join_condition = F.expr(
        "length = piece_length AND rank >= first_rank AND rank < first_rank + pieces"
    )
    row = (
        F.col("row")
        .withField(
            "sequence_id",
            F.expr("first_sequence + (rank - first_rank) DIV per_sequence"),
        )
        .withField(
            "offset",
            F.expr("first_offset + (rank - first_rank) % per_sequence * length"),
        )
    )
    return (
        ranked_df.join(F.broadcast(placements), join_condition)
        .select(row.alias("row"))
        .select("row.*")
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Combine packed `token_pieces` into one row per sequence: its `ids` and its pieces' `doc_ids` and `offsets`."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    ids_expr = "aggregate(pieces.ids, X'', (done, next) -> concat(done, next)) AS ids"
    grouped_df = packed_df.groupBy("sequence_id").agg(pieces)
    return grouped_df.selectExpr(
        "sequence_id", ids_expr, "pieces.doc_id AS doc_ids", "pieces.offset AS offsets"
    )


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[Placement]:
    """Plan placements for `counts[length]` pieces of each length, longest first.

    A piece longer than a third of the capacity starts a new sequence and is paired with the longest other such piece
    that fits; a third one never fits. Each smaller piece goes into the smallest gap that fits it, or starts a new
    sequence if there is none.
    """
    if any(not 1 <= length <= capacity for length in counts):
        raise ValueError(f"every piece needs a length from 1 to {capacity}")
    plan = _PackingPlan(counts, capacity)
    large_lengths = sorted(length for length in counts if 3 * length > capacity)
    while large_lengths:
        longest = large_lengths[-1]
        candidates = large_lengths[: bisect_right(large_lengths, capacity - longest)]
        if candidates and candidates[-1] == longest and plan.left[longest] == 1:
            candidates.pop()
        plan.match(longest, candidates[-1] if candidates else None)
        for length in {longest, *candidates[-1:]}:
            if not plan.left[length]:
                del large_lengths[bisect_left(large_lengths, length)]
    for length in sorted(counts, reverse=True):
        while plan.left[length]:
            plan.best_fit(length)
    return plan.placements


class _PackingPlan:
    """Tracks ranges of consecutive sequences with the same layout, so each step can place pieces in bulk."""

    def __init__(self, counts: Mapping[int, int], capacity: int):
        self.left, self.placements = dict(counts), []
        self._counts = counts
        self._capacity = capacity
        self._opened = 0
        self._gaps: list[tuple[int, int, int]] = []

    def match(self, length: int, pair_length: int | None) -> None:
        if pair_length is None:
            n_seqs = self.left[length]
        else:
            n_seqs = (
                self.left[length] // 2
                if pair_length == length
                else min(self.left[length], self.left[pair_length])
            )
        gap = self._put(length, self._opened, n_seqs, 1, self._capacity)
        if pair_length is not None:
            gap = self._put(pair_length, self._opened, n_seqs, 1, gap)
        self._offer(gap, self._opened, n_seqs)
        self._opened += n_seqs

    def best_fit(self, length: int) -> None:
        gap_index = bisect_left(self._gaps, (length,))
        if gap_index < len(self._gaps):
            gap, first_seq, n_seqs = self._gaps.pop(gap_index)
        else:
            gap = self._capacity
            first_seq = self._opened
            n_seqs = -(-self.left[length] // (self._capacity // length))
            self._opened += n_seqs
        per_seq = min(gap // length, self.left[length])
        n_used = min(n_seqs, self.left[length] // per_seq)
        self._offer(
            self._put(length, first_seq, n_used, per_seq, gap), first_seq, n_used
        )
        self._offer(gap, first_seq + n_used, n_seqs - n_used)

    def _put(
        self, length: int, first_seq: int, n_seqs: int, per_seq: int, gap: int
    ) -> int:
        rank = self._counts[length] - self.left[length] + 1
        self.placements.append(
            Placement(
                length, rank, n_seqs * per_seq, first_seq, per_seq, self._capacity - gap
            )
        )
        self.left[length] -= n_seqs * per_seq
        return gap - per_seq * length

    def _offer(self, gap: int, first_seq: int, n_seqs: int) -> None:
        if gap and n_seqs:
            insort(self._gaps, (gap, first_seq, n_seqs))


def _split_into_pieces(
    doc_ids: pa.Array, token_ids: np.ndarray, counts: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = -(-counts // capacity)
    doc_indices = offsets_to_segment_ids(lengths_to_offsets(piece_counts))
    piece_indices = concat_ranges(0, piece_counts)
    lengths = np.minimum(counts[doc_indices] - piece_indices * capacity, capacity)
    buffers = [
        None,
        pa.py_buffer(token_ids.itemsize * lengths_to_offsets(lengths)),
        pa.py_buffer(token_ids),
    ]
    token_bytes = pa.Array.from_buffers(
        pa.large_binary(), len(piece_indices), buffers
    ).cast(pa.binary())
    columns = [
        doc_ids.take(doc_indices),
        piece_indices.astype(np.int32),
        piece_indices * capacity,
        lengths,
        token_bytes,
    ]
    return pa.record_batch(columns, names=["doc_id", "piece", "start", "length", "ids"])
