"""Token counts and token ids for untruncated texts, computed in batches of equal byte size.

Texts are split at boundaries that no token crosses, so a batch may end in the middle of a long text. The resulting
parts are mostly single words that repeat often, so each worker tokenizes a distinct part once and stores the result
in a size-bounded cache.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.batches import (
    TextBuffer,
    lengths_to_offsets,
    concat_ranges,
    ship_library,
)

BATCH_BYTES = 6 << 20
CACHE_BYTES = 96 << 20
PARTS_PER_CALL = 256

# In UTF-8, the second-to-last byte of every non-ASCII whitespace character is one of these.
UNICODE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)
# Splitting is enabled for a tokenizer only if it leaves the token ids of this text unchanged.
PROBE_TEXT = "It's a test, of 12 345.\nTwo  spaces \n\n and\ttabs... we'll see.\n\n ÉTÉ é ́ 日本　 x,y ! ."

EncodeFn = Callable[[Sequence[str]], tuple[np.ndarray, np.ndarray]]


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of vocabulary file `name` in `directory` (default: the TOKENIZER_DIR environment variable)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def token_count(
    text: Column | str, tokenizer: str, batch_bytes: int = BATCH_BYTES
) -> Column:
    """Count the tokens in the full text without adding BOS or EOS tokens. Returns 0 for a null or empty text.

    `tokenizer` is the path, on every executor, of a `tokenizers` .json file or a `sentencepiece` .model file.
    Only the counts leave the Python worker. Each row is counted independently, regardless of its other columns.
    """
    get_encoder = make_encoder_provider(SparkSession.active(), tokenizer, batch_bytes)

    def count(texts: pa.Array) -> pa.Array:
        return pa.array(get_encoder().count(TextBuffer(texts)))

    return F.arrow_udf(count, "bigint")(text)


def make_encoder_provider(
    spark: SparkSession, tokenizer: str, batch_bytes: int = BATCH_BYTES
) -> Callable[[], Encoder]:
    """Return a function that provides one shared encoder to all of a query's tasks in the same Python worker."""
    ship_library(spark)
    return partial(_get_cached_encoder, uuid.uuid4().hex, tokenizer, batch_bytes)


# Per-worker cache from tokenizer path to the latest query id and its encoder. Earlier queries' encoders are evicted.
_encoder_cache: dict[str, tuple[str, Encoder]] = {}


def _get_cached_encoder(query: str, tokenizer: str, batch_bytes: int) -> Encoder:
    if tokenizer not in _encoder_cache or _encoder_cache[tokenizer][0] != query:
        _encoder_cache.pop(tokenizer, None)
        _encoder_cache[tokenizer] = query, Encoder(tokenizer, batch_bytes)
    return _encoder_cache[tokenizer][1]


class Encoder:
    def __init__(
        self,
        tokenizer: str,
        batch_bytes: int = BATCH_BYTES,
        remembered_bytes: int = CACHE_BYTES,
    ):
        self._encode, special_tokens = _load_tokenizer(tokenizer)
        self._batch_bytes = batch_bytes
        self._remembered_bytes = remembered_bytes
        self._forget()
        self.splits = True
        probe = "a " + " b ".join([*special_tokens, PROBE_TEXT])
        self.splits = np.array_equal(
            self.encode(TextBuffer(pa.array([probe])))[0], self._encode([probe])[0]
        )

    def count(self, texts: TextBuffer) -> np.ndarray:
        counts = np.zeros(len(texts.offsets) - 1, np.int64)
        for _, _, batch_counts in self._batches(texts):
            counts += batch_counts
        return counts

    def encode(self, texts: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        ids = [np.zeros(0, np.uint32)]
        counts = np.zeros(len(texts.offsets) - 1, np.int64)
        for starts, lengths, batch_counts in self._batches(texts):
            ids.append(self._ids[concat_ranges(starts, lengths)])
            counts += batch_counts
        return np.concatenate(ids), counts

    def _batches(
        self, texts: TextBuffer
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each batch, yield the parts' offsets into the cached ids, and the token counts per part and per text."""
        batch_offsets = np.linspace(
            0, texts.size, -(-texts.size // self._batch_bytes) + 1
        ).astype(np.int64)
        content = pa.py_buffer(texts.content)
        consumed_bytes = 0
        for start, stop in zip(batch_offsets, batch_offsets[1:]):
            part_offsets = np.append(
                consumed_bytes, self._boundaries(texts, start, stop)
            )
            if len(part_offsets) > 1:
                parts = pa.LargeStringArray.from_buffers(
                    len(part_offsets) - 1, pa.py_buffer(part_offsets), content
                )
                starts, lengths = self._recall(parts.dictionary_encode())
                text_bounds = np.searchsorted(
                    part_offsets,
                    np.clip(texts.offsets, consumed_bytes, part_offsets[-1]),
                )
                yield starts, lengths, np.diff(lengths_to_offsets(lengths)[text_bounds])
                consumed_bytes = part_offsets[-1]
        pa.default_memory_pool().release_unused()

    def _boundaries(self, texts: TextBuffer, start: int, stop: int) -> np.ndarray:
        """Return the byte offsets in (`start`, `stop`] at which it is safe to split.

        A split is safe at the end of a text, before a space or line feed that starts a run of whitespace, and
        between an ASCII letter and a full stop or comma.
        """
        is_boundary = np.zeros(stop - start, bool)
        if self.splits:
            prev_byte = texts.data[start:stop]
            next_byte = texts.data[start + 1 : stop + 1]
            is_boundary = ((next_byte == ord(" ")) | (next_byte == ord("\n"))) & (
                prev_byte > ord(" ")
            )
            non_ascii_idx = np.flatnonzero(is_boundary & (prev_byte >= 0x80))
            is_boundary[non_ascii_idx] = ~np.isin(
                texts.data[start + non_ascii_idx - 1], UNICODE_SPACE_BYTES
            )
            is_boundary |= ((next_byte == ord(".")) | (next_byte == ord(","))) & (
                (prev_byte | 0x20) - ord("a") < 26
            )
        is_boundary[
            texts.offsets[(texts.offsets > start) & (texts.offsets <= stop)] - start - 1
        ] = True
        return np.flatnonzero(is_boundary) + start + 1

    def _recall(self, parts: pa.DictionaryArray) -> tuple[np.ndarray, np.ndarray]:
        if (
            self._known.nbytes + self._offsets.nbytes + self._ids.nbytes
            > self._remembered_bytes
        ):
            self._forget()
        dictionary_idx = (
            pc.index_in(self._known, value_set=parts.dictionary)
            .fill_null(-1)
            .to_numpy()
        )
        cache_idx = np.full(len(parts.dictionary), -1)
        cache_idx[dictionary_idx[dictionary_idx >= 0]] = np.flatnonzero(
            dictionary_idx >= 0
        )
        if len(cache_misses := np.flatnonzero(cache_idx < 0)):
            cache_idx[cache_misses] = len(self._known) + np.arange(len(cache_misses))
            self._learn(parts.dictionary.take(cache_misses))
        starts = self._offsets[cache_idx]
        indices = parts.indices.to_numpy()
        return starts.take(indices), (self._offsets[cache_idx + 1] - starts).take(
            indices
        )

    def _learn(self, parts: pa.Array) -> None:
        strings = [
            part.decode(errors="replace")
            for part in parts.cast(pa.large_binary()).to_numpy(False)
        ]
        chunk_starts = range(0, len(strings), PARTS_PER_CALL)
        ids, lengths = zip(
            *(
                self._encode(strings[start : start + PARTS_PER_CALL])
                for start in chunk_starts
            )
        )
        self._known = pa.concat_arrays([self._known, parts])
        self._offsets = np.append(
            self._offsets, len(self._ids) + np.cumsum(np.concatenate(lengths))
        )
        self._ids = np.concatenate([self._ids, *ids])

    def _forget(self) -> None:
        self._known = pa.array([], pa.large_string())
        self._offsets, self._ids = np.zeros(1, np.int64), np.zeros(0, np.uint32)


def _load_tokenizer(path: str) -> tuple[EncodeFn, list[str]]:
    """Return an encode function (strings to concatenated ids and per-string counts) and the special tokens."""
    if path.endswith(".model"):
        processor = sentencepiece.SentencePieceProcessor(model_file=path)

        def encode_sentencepiece(
            strings: Sequence[str],
        ) -> tuple[np.ndarray, np.ndarray]:
            encodings = [
                np.array(processor.encode(string), np.uint32) for string in strings
            ]
            return np.concatenate(encodings), np.array([len(ids) for ids in encodings])

        return encode_sentencepiece, []

    tokenizer = tokenizers.Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_pretokenized(strings: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        encoding = tokenizer.encode(
            strings, is_pretokenized=True, add_special_tokens=False
        )
        return np.array(encoding.ids, np.uint32), np.bincount(
            np.array(encoding.word_ids, int), minlength=len(strings)
        )

    return encode_pretokenized, [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
