"""Utilities for running NumPy code on Arrow batches of text inside Spark tasks."""

from __future__ import annotations

import io
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterator
from importlib import resources
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tillhouse.session import resolve_output_dir
from tillhouse.sources.files import FileSystem

SLICE_BYTES = 1 << 20

# BYTE_MASKS[n] selects the first n bytes of a little-endian 64-bit word.
BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)

_shipped_to = weakref.WeakSet()
_ship_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Ship this library to the executors as a zip in the shared directory, so they do not need it installed."""
    with _ship_lock:
        if spark.sparkContext in _shipped_to:
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            directories = [("tillhouse", resources.files("tillhouse"))]
            for prefix, directory in directories:
                for entry in directory.iterdir():
                    if entry.is_dir():
                        directories.append((f"{prefix}/{entry.name}", entry))
                    elif entry.name.endswith(".py"):
                        archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())
        fs = FileSystem(spark)
        path = fs.absolute(
            f"{resolve_output_dir(spark)}/tillhouse-{uuid.uuid4().hex}.zip"
        )
        fs.create_bytes(path, zip_buffer.getvalue())
        spark.sparkContext.addPyFile(path)
        _shipped_to.add(spark.sparkContext)


def map_texts(
    text: Column | str, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply `func` to `text` as an Arrow UDF of SQL type `return_type`, one `byte_slices` chunk at a time."""
    ship_library(SparkSession.active())

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(chunk) for chunk in byte_slices(texts)])

    return F.arrow_udf(apply, return_type)(text)


def as_bytes(texts: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Convert `texts` to a single binary array, replacing nulls with empty values."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    return texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts


def byte_slices(
    texts: pa.Array | pa.ChunkedArray, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield one or more consecutive slices of `as_bytes(texts)`. Only a single-text slice may exceed `max_bytes`."""
    texts = as_bytes(texts)
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while True:
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + max_bytes, side="right")) - 1,
            start + 1,
        )
        yield texts[start:stop]
        if (start := stop) >= len(texts):
            return


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment offsets."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + length) into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit values."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def make_translation_table(map_byte: Callable[[bytes], int]) -> bytes:
    """Build a `bytes.translate` table by applying `map_byte` to every byte value."""
    return bytes(map_byte(bytes([byte])) for byte in range(256))


NOT_SPACE = make_translation_table(lambda byte: not byte.isspace())
LETTER_OR_DIGIT = make_translation_table(
    lambda byte: byte.isalnum() or not byte.isascii()
)


class WordSpans(NamedTuple):
    """Byte spans of the words in a batch of texts. Text i has the word indices [offsets[i], offsets[i + 1])."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


class TextBuffer:
    """Texts concatenated into one byte array and padded with eight zero bytes. If `lower` is set, A-Z are lowercased."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray, lower: bool = False):
        texts = as_bytes(texts)
        self.offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
        self.size = int(self.offsets[-1])
        content = b"".join([*texts.to_pylist(), bytes(8)])
        self.content = content.lower() if lower else content
        self.data = np.frombuffer(self.content, np.uint8)

    def translated(self, table: bytes) -> np.ndarray:
        return np.frombuffer(self.content.translate(table), np.uint8)

    def words(self, table: bytes) -> WordSpans:
        """Tokenize each text into maximal runs of bytes that `table` maps to 1."""
        in_word = np.zeros(self.size + 2, bool)
        in_word[1:-1] = self.translated(table)[: self.size].view(bool)
        is_boundary = in_word[1:] != in_word[:-1]
        is_boundary[self.offsets] = True
        starts = np.flatnonzero(is_boundary & in_word[1:])
        ends = np.flatnonzero(is_boundary & in_word[:-1])
        return WordSpans(starts, ends, np.searchsorted(starts, self.offsets))

    def heads(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return up to the first eight bytes of each range as a little-endian uint64."""
        uint64_view = np.ndarray(self.size + 1, "<u8", self.content, strides=(1,))
        return uint64_view[starts] & BYTE_MASKS[np.minimum(lengths, 8)]

    def hashes(self, words: WordSpans) -> np.ndarray:
        """Compute a 64-bit hash over all bytes of each word."""
        lengths = words.ends - words.starts
        hashes = mix64(self.heads(words.starts, lengths)) + lengths.view(np.uint64)
        long_idx = np.flatnonzero(lengths > 8)
        n_blocks = (lengths[long_idx] - 1) >> 3
        offsets = 8 * concat_ranges(1, n_blocks)
        tails = self.heads(
            np.repeat(words.starts[long_idx], n_blocks) + offsets,
            np.repeat(lengths[long_idx], n_blocks) - offsets,
        )
        hashes[long_idx] += np.add.reduceat(
            mix64(mix64(tails) + offsets.view(np.uint64)),
            lengths_to_offsets(n_blocks)[:-1],
        )
        return mix64(hashes)
