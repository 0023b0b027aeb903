import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_rows_equal
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, random_text
from tests.llm.test_tokens import reference_encoder
from tillhouse.llm import jobs
from tillhouse.llm.corpus import read_corpus_table
from tillhouse.llm.packing import assemble_sequences, pack, plan_sequences, token_pieces
from tillhouse.llm.tokens import tokenizer_path
from tillhouse.session import checkpoint


def reference_fill_lengths(lengths, capacity):
    large_lengths = sorted(length for length in lengths if 3 * length > capacity)
    fill_lengths = []
    while large_lengths:
        fill_lengths.append(large_lengths.pop())
        if candidates := [
            length for length in large_lengths if fill_lengths[-1] + length <= capacity
        ]:
            large_lengths.remove(candidates[-1])
            fill_lengths[-1] += candidates[-1]
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        if candidates := [fill for fill in fill_lengths if fill + length <= capacity]:
            fill_lengths[fill_lengths.index(max(candidates))] += length
        else:
            fill_lengths.append(length)
    return sorted(fill_lengths)


def get_fill_lengths(placements):
    """Return the sorted token counts per sequence, asserting that sequence ids and offsets have no gaps or overlaps."""
    fill_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == fill_lengths[sequence_id]
        fill_lengths[sequence_id] += length
    assert list(fill_lengths) == list(range(len(fill_lengths)))
    return sorted(fill_lengths.values())


def expected_pieces(rows, capacity):
    for doc_id, text in rows:
        token_ids = np.array(
            [*reference_encoder(jobs.PACKING_TOKENIZER)(text or ""), 1], "<u4"
        )
        for piece, start in enumerate(range(0, len(token_ids), capacity)):
            yield doc_id, piece, start, min(
                len(token_ids) - start, capacity
            ), token_ids[start : start + capacity].tobytes()


@settings(deadline=None, max_examples=300)
@given(
    st.integers(1, 30).flatmap(
        lambda capacity: st.tuples(
            st.just(capacity), st.lists(st.integers(1, capacity), max_size=80)
        )
    )
)
def test_histogram_plan_matches_reference_bin_packing(case):
    capacity, lengths = case
    ranks, placements = [], []
    for (
        length,
        first_rank,
        n_pieces,
        first_sequence,
        per_sequence,
        offset,
    ) in plan_sequences(Counter(lengths), capacity):
        ranks += [(length, first_rank + n) for n in range(n_pieces)]
        placements += [
            (
                first_sequence + n // per_sequence,
                offset + n % per_sequence * length,
                length,
            )
            for n in range(n_pieces)
        ]
    assert sorted(ranks) == sorted(
        (length, n + 1)
        for length, count in Counter(lengths).items()
        for n in range(count)
    )
    assert get_fill_lengths(placements) == reference_fill_lengths(lengths, capacity)


def test_edge_case_rows_round_trip_through_packing(spark, many_partitions):
    rows = (
        [(i, random_text(i % 50, i % 50 * 3)) for i in range(150)]
        + [(i, "tie") for i in range(200, 400)]
        + EDGE_CASE_ROWS
    )
    pieces_df = token_pieces(
        make_documents_df(spark, rows), tokenizer_path(jobs.PACKING_TOKENIZER), 1, 256
    )
    packed_df = checkpoint(
        pack(
            pieces_df.selectExpr("*", "'mine' AS rank", "'old' AS offset", "1 AS row"),
            256,
        )
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    packed_rows = packed_df.collect()
    unpacked = [
        (*row[:4], sequences[row.sequence_id][4 * row.offset :][: 4 * row.length])
        for row in packed_rows
    ]
    assert Counter(unpacked) == Counter(expected_pieces(rows, 256))
    assert (
        max(
            get_fill_lengths(
                (row.sequence_id, row.offset, row.length) for row in packed_rows
            )
        )
        == 256
    )
    assert {row.rank for row in packed_rows} == {"mine"}


@pytest.mark.parametrize("length", [None, 0, 9])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError):
        pack(
            spark.createDataFrame(
                [(1, 0, length)], "doc_id bigint, piece int, length bigint"
            ),
            8,
        )


def test_empty_input_returns_no_pieces(spark):
    assert jobs.build_packing_manifest(make_documents_df(spark, [])).collect() == []


def test_job_packs_sample_corpus_near_optimally(spark, sample_shop):
    packed_df = checkpoint(jobs.packed_sequences(spark, sample_shop))
    pieces = expected_pieces(
        read_corpus_table(spark, sample_shop, "documents")
        .select("doc_id", "text")
        .collect(),
        4096,
    )
    assert_rows_equal(
        packed_df.drop("sequence_id", "offset"),
        [(*piece[:4], zlib.crc32(piece[4])) for piece in pieces],
    )
    fill_lengths = get_fill_lengths(
        packed_df.select("sequence_id", "offset", "length").collect()
    )
    assert (
        max(fill_lengths) <= 4096 and len(fill_lengths) <= sum(fill_lengths) // 4096 + 2
    )
