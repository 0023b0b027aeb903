"""A byte-level convolutional network for document quality scoring.

Each text is split into overlapping chunks. Every chunk passes through a 1D convolution, max pooling and a hidden
layer, and the activations are averaged across chunks to produce one probability. The network is trained on a bounded
sample; scoring is a single pass over the corpus with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame

from tillhouse.llm.batches import (
    TextBuffer,
    as_bytes,
    map_texts,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)
from tillhouse.llm.corpus import collect_sample, sample_by_hash
from tillhouse.llm.descent import Adam, sigmoid

FILTERS, WIDTH, HIDDEN = 24, 6, 32
# Chunks overlap by more than the filter width, so every WIDTH-byte window is fully contained in at least one chunk.
CHUNK, STRIDE = 128, 120
CONV_POSITIONS = CHUNK - WIDTH + 1
# Pads the last chunk of a text. This byte never occurs in valid UTF-8.
PADDING = 0xFF
# Decay scales, in bytes, of the length features that let the output layer distinguish short texts from long ones.
SHORTNESS_SCALES = np.array([32.0, 128.0, 512.0])
CHUNKS_AT_ONCE, TEXTS_PER_STEP = 512, 24


class Weights(NamedTuple):
    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray


class Chunks:
    """Overlapping byte chunks for a batch of texts. An empty text yields one chunk containing only padding."""

    def __init__(self, texts: TextBuffer):
        self.text_lengths = np.diff(texts.offsets)
        chunk_counts = (
            1 + (np.maximum(self.text_lengths - CHUNK, 0) + STRIDE - 1) // STRIDE
        )
        self.offsets = lengths_to_offsets(chunk_counts)
        self.text = offsets_to_segment_ids(self.offsets)
        self._starts = texts.offsets[self.text] + STRIDE * concat_ranges(
            0, chunk_counts
        )
        self._lengths = np.minimum(texts.offsets[self.text + 1] - self._starts, CHUNK)
        self._windows = sliding_window_view(np.pad(texts.data, (0, CHUNK)), CHUNK)
        weight = self._lengths + 1
        self.share = (
            weight / np.add.reduceat(weight, self.offsets[:-1])[self.text]
        ).astype(np.float32)[:, None]

    def blocks(self, block_size: int) -> Iterator[np.ndarray]:
        """Yield byte matrices of up to `block_size` chunks, one chunk per column."""
        for offset in range(0, len(self.text), block_size):
            starts = self._starts[offset : offset + block_size]
            lengths = self._lengths[offset : offset + block_size]
            block = np.where(
                np.arange(CHUNK) < lengths[:, None], self._windows[starts], PADDING
            )
            yield np.ascontiguousarray(block.T, np.intp)


class QualityNetwork:
    def __init__(self, weights: Weights):
        self.weights = weights

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that the full text is high quality. Null text is scored as an empty string."""
        return map_texts(text, QualityNetwork(self.weights).probabilities, "double")

    def probabilities(self, texts: pa.Array) -> pa.Array:
        chunks = Chunks(TextBuffer(texts))
        pooled = np.concatenate(
            [self._pool(block) for block in chunks.blocks(CHUNKS_AT_ONCE)]
        )
        _, features = _forward_hidden(self.weights, chunks, pooled)
        return pa.array(sigmoid(features @ self.weights.output))

    @cached_property
    def _pair_responses(self) -> np.ndarray:
        """Filter responses precomputed for every byte pair at each even offset, halving the lookups per convolution."""
        filters = self.weights.filters
        return (filters[0::2, :, None] + filters[1::2, None, :]).reshape(
            WIDTH // 2, 256 * 256, FILTERS
        )

    def _pool(self, block: np.ndarray) -> np.ndarray:
        byte_pairs = block[:-1] << 8 | block[1:]
        first_table, *other_tables = self._pair_responses
        pooled = np.full((block.shape[1], FILTERS), -np.inf, np.float32)
        for position in range(CONV_POSITIONS):
            response = first_table.take(byte_pairs[position], axis=0)
            for pair_index, table in enumerate(other_tables, 1):
                response += table.take(byte_pairs[position + 2 * pair_index], axis=0)
            np.maximum(pooled, response, out=pooled)
        return pooled


def fit_quality_network(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 6000,
    max_bytes: int = 32 << 20,
    max_text_bytes: int = 16 << 10,
    steps: int = 300,
    seed: int = 0,
) -> QualityNetwork:
    """Train the network on a sample of the documents in `labels` (`doc_id`, `label`: 1 for good, 0 for bad).

    The sample contains up to `max_examples` untruncated texts, limited to `max_text_bytes` each and `max_bytes` in
    total. Labels with a null ID or any other value are ignored, and duplicate rows count as one example. With no
    examples, every text scores 0.5. Other columns of either table are not read.
    """
    valid_labels = labels.selectExpr("doc_id", "CAST(label AS int) AS label").filter(
        "label IN (0, 1)"
    )
    sample = collect_sample(
        docs,
        sample_by_hash(valid_labels, max_examples, seed),
        max_bytes,
        max_text_bytes,
    )
    return train(as_bytes(sample["text"]), sample["label"].to_numpy(), steps, seed)


def train(
    texts: pa.Array, labels: np.ndarray, steps: int, seed: int = 0
) -> QualityNetwork:
    rng = np.random.default_rng(seed)
    weights = Weights(
        rng.normal(0, 0.1, (WIDTH, 256, FILTERS)).astype(np.float32),
        rng.normal(0, FILTERS**-0.5, (FILTERS, HIDDEN)).astype(np.float32),
        np.full(HIDDEN, 0.1, np.float32),
        np.zeros(HIDDEN + len(SHORTNESS_SCALES) + 1),
    )
    optimizer = Adam(weights, 0.03, steps)
    for _ in range(steps if len(texts) else 0):
        batch_indices = rng.choice(
            len(texts), min(TEXTS_PER_STEP, len(texts)), replace=False
        )
        optimizer.step(
            gradients(weights, texts.take(batch_indices), labels[batch_indices])
        )
    return QualityNetwork(weights)


def gradients(weights: Weights, texts: pa.Array, labels: np.ndarray) -> Weights:
    """Compute the gradient of the mean cross-entropy loss with respect to each weight."""
    chunks = Chunks(TextBuffer(texts))
    (block,) = chunks.blocks(len(chunks.text))
    pooled = np.full((block.shape[1], FILTERS), -np.inf, np.float32)
    argmax = np.zeros(pooled.shape, np.uint8)
    for position in range(CONV_POSITIONS):
        response = weights.filters[0].take(block[position], axis=0)
        for offset in range(1, WIDTH):
            response += weights.filters[offset].take(block[position + offset], axis=0)
        np.maximum(argmax, (response > pooled) * np.uint8(position), out=argmax)
        np.maximum(pooled, response, out=pooled)
    hidden, features = _forward_hidden(weights, chunks, pooled)

    d_logits = (sigmoid(features @ weights.output) - labels) / len(labels)
    d_hidden = (
        np.outer(d_logits[chunks.text], weights.output[:HIDDEN])
        * chunks.share
        * (hidden > 0)
    )
    d_pooled = (d_hidden @ weights.hidden.T).ravel()
    chunk_indices = np.arange(len(pooled))[:, None]
    weight_indices = (
        block[argmax + offset, chunk_indices] * FILTERS + np.arange(FILTERS)
        for offset in range(WIDTH)
    )
    d_filters = np.stack(
        [
            np.bincount(indices.ravel(), d_pooled, 256 * FILTERS)
            for indices in weight_indices
        ]
    )
    return Weights(
        d_filters.reshape(WIDTH, 256, FILTERS),
        pooled.T @ d_hidden,
        d_hidden.sum(0),
        d_logits @ features,
    )


def _forward_hidden(
    weights: Weights, chunks: Chunks, pooled: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hidden activations for each chunk and the output layer's input features for each text."""
    hidden = np.maximum(pooled @ weights.hidden + weights.hidden_bias, 0)
    mean_hidden = np.add.reduceat(
        hidden * chunks.share, chunks.offsets[:-1], dtype=np.float64
    )
    length_features = 4 * np.exp(-chunks.text_lengths[:, None] / SHORTNESS_SCALES)
    return hidden, np.column_stack(
        [mean_hidden, length_features, np.ones(len(mean_hidden))]
    )
