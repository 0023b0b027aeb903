import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import make_documents_df, random_text
from tillhouse.llm.batches import NOT_SPACE, TextBuffer, byte_slices
from tillhouse.llm.corpus import collect_sample, sample_by_hash

TEXTS = st.lists(st.none() | st.text("aAbé\0 \n", max_size=40), max_size=8)


@settings(deadline=None)
@given(TEXTS, st.integers(1, 50))
def test_byte_slices_cover_all_texts_and_respect_size_limit(texts, max_bytes):
    slices = [
        batch.to_pylist()
        for batch in byte_slices(pa.array(texts, pa.string()), max_bytes)
    ]
    assert [text for batch in slices for text in batch] == [
        (text or "").encode() for text in texts
    ]
    assert all(len(batch) == 1 or sum(map(len, batch)) <= max_bytes for batch in slices)


@settings(deadline=None)
@given(TEXTS)
def test_words_respect_text_boundaries_and_hash_without_collisions(texts):
    buffer = TextBuffer(pa.array(texts, pa.string()), lower=True)
    spans = buffer.words(NOT_SPACE)
    words = [buffer.content[start:end] for start, end in zip(spans.starts, spans.ends)]
    words_by_text = [
        words[start:stop] for start, stop in zip(spans.offsets, spans.offsets[1:])
    ]
    assert words_by_text == [(text or "").encode().lower().split() for text in texts]
    hashes = buffer.hashes(spans).tolist()
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


def test_sample_respects_byte_limits_and_is_independent_of_partitioning(spark):
    docs = make_documents_df(
        spark, [(i, random_text(i, 10 + i)) for i in range(200)] + [(None, "no id")]
    )
    samples = [
        collect_sample(
            df,
            sample_by_hash(df.select("doc_id"), 50),
            max_bytes=8000,
            max_text_bytes=900,
        )
        for df in (docs, docs.repartition(3))
    ]
    sizes = [len(text.encode()) for text in samples[0]["text"].to_pylist()]
    assert samples[0] == samples[1]
    assert 7100 < sum(sizes) <= 8000 and max(sizes) <= 900
