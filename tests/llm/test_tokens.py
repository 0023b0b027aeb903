from functools import cache

import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_rows_equal
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df
from tillhouse.llm import jobs
from tillhouse.llm.batches import TextBuffer
from tillhouse.llm.corpus import read_corpus_table
from tillhouse.llm.tokens import Encoder, token_count, tokenizer_path

FILES = ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
FRAGMENTS = [
    *"  \n\n\t\r.,!'aZ7éΣİ日🙂\x00\x1c\x7f\u0085 ́ ᠎    　",
    *["'s", "'ll", "word", "<|endoftext|>", "<|startoftext|>", "<s>"],
]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
    max_size=6,
)


@cache
def reference_encoder(name):
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(
            model_file=tokenizer_path(name)
        ).encode
    tokenizer = tokenizers.Tokenizer.from_file(tokenizer_path(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@cache
def small_buffer_encoder(name):
    return Encoder(tokenizer_path(name), batch_bytes=16, remembered_bytes=2000)


@pytest.mark.parametrize("name", FILES)
@settings(deadline=None, max_examples=300)
@given(TEXTS)
def test_splitting_batching_and_cache_eviction_preserve_token_ids(name, texts):
    expected = [reference_encoder(name)(text or "") for text in texts]
    ids, counts = small_buffer_encoder(name).encode(
        TextBuffer(pa.array(texts, pa.string()))
    )
    assert counts.tolist() == [len(tokens) for tokens in expected]
    assert ids.tolist() == [token for tokens in expected for token in tokens]


def test_splits_texts_only_for_supported_tokenizers():
    assert [small_buffer_encoder(name).splits for name in FILES] == [True, True, False]


def test_token_count_handles_edge_cases(spark):
    rows = [*EDGE_CASE_ROWS, (1, "ab" * 100_000)]
    count_column = token_count("text", tokenizer_path(FILES[0]), batch_bytes=50_000)
    expected = [
        (doc_id, len(reference_encoder(FILES[0])(text or ""))) for doc_id, text in rows
    ]
    assert_rows_equal(
        make_documents_df(spark, rows).select("doc_id", count_column), expected
    )
    assert make_documents_df(spark, []).select(count_column).collect() == []


def test_job_counts_match_reference_tokenizer(spark, sample_shop):
    docs = (
        read_corpus_table(spark, sample_shop, "documents")
        .select("doc_id", "text")
        .collect()
    )
    counts = [
        (doc_id, len(text.encode()), len(reference_encoder(FILES[0])(text)))
        for doc_id, text in docs
    ]
    assert_rows_equal(
        jobs.token_counts(spark, sample_shop), [(*row, row[2] > 1024) for row in counts]
    )
