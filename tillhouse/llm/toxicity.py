"""Toxicity scoring with positive-unlabelled (PU) learning, which needs no labelled non-toxic examples.

The classifier is a linear model over word and word-prefix features, so it generalizes to unseen inflections of a
slur. It minimizes the non-negative PU risk of Kiryo, Niu, du Plessis and Sugiyama (NeurIPS 2017). It is fitted on a
bounded sample; scoring takes a single pass over the corpus with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from tillhouse.llm.batches import (
    BYTE_MASKS,
    LETTER_OR_DIGIT,
    TextBuffer,
    as_bytes,
    byte_slices,
    map_texts,
    offsets_to_segment_ids,
)
from tillhouse.llm.corpus import collect_sample, sample_by_hash
from tillhouse.llm.descent import Adam, sigmoid

STEM_BYTES = range(3, 9)
MAX_TERMS, MIN_TOXIC_TEXTS = 4096, 3
# Minimum z-score of a term's log rate ratio, toxic versus unlabelled, for it to enter the vocabulary.
MIN_EVIDENCE = 2.5
# L1 regularization strength, as a fraction of the risk of classifying every text as non-toxic.
L1_PENALTY = 2e-4
# L2 regularization strength: the cost of half a squared weight, measured in false negatives.
SHRINKAGE = 0.1
# Feature dropout rate per step, so that a rare insult is learned even if it always co-occurs with a common one.
HIDDEN_SHARE = 0.3
HASH_FILTER_BITS = 20


class SparseTermMatrix(NamedTuple):
    """A binary document-term matrix in COO format: text `rows[i]` contains term `columns[i]`."""

    rows: np.ndarray
    columns: np.ndarray
    texts: int

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, weights[self.columns], self.texts)

    def column_sums(self, row_weights: np.ndarray, n_terms: int) -> np.ndarray:
        return np.bincount(self.columns, row_weights[self.rows], n_terms)


@dataclass
class Vocabulary:
    """Sorted 64-bit term codes."""

    codes: np.ndarray

    @cached_property
    def _sieve(self) -> np.ndarray:
        hash_filter = np.zeros(1 << HASH_FILTER_BITS, bool)
        hash_filter[_hash_filter_slots(self.codes)] = True
        return hash_filter

    def find(self, texts: pa.Array) -> SparseTermMatrix:
        n_terms = max(len(self.codes), 1)
        flat_indices = []
        for rows, codes in _extract_terms(texts):
            candidates = np.flatnonzero(self._sieve[_hash_filter_slots(codes)])
            columns = np.searchsorted(self.codes, codes[candidates]) % n_terms
            flat_indices.append(
                np.unique(
                    (rows[candidates] * n_terms + columns)[
                        self.codes[columns] == codes[candidates]
                    ]
                )
            )
        return SparseTermMatrix(
            *np.divmod(np.concatenate(flat_indices), n_terms), len(texts)
        )

    def text_counts(self, texts: pa.Array) -> np.ndarray:
        return sum(
            np.bincount(self.find(batch).columns, minlength=len(self.codes))
            for batch in byte_slices(texts)
        )


@dataclass
class ToxicityClassifier:
    vocabulary: Vocabulary
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability, from 0 to 1, that the full text is toxic. Null and empty texts score lowest."""
        return map_texts(text, self.probabilities, "double")

    def probabilities(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            sigmoid(self.vocabulary.find(texts).times(self.weights) + self.bias)
        )


def fit_toxicity_classifier(
    docs: DataFrame,
    confirmed_df: DataFrame,
    prior: float,
    max_confirmed: int = 2000,
    max_unlabelled: int = 8000,
    max_bytes: int = 48 << 20,
    max_text_bytes: int = 64 << 10,
    steps: int = 300,
) -> ToxicityClassifier:
    """Fit the classifier with the `doc_id`s in `confirmed_df` as positives and a sample of all `docs` as unlabelled.

    `prior` is the estimated fraction of documents that are toxic. The sample is limited to `max_confirmed` positive
    and `max_unlabelled` unlabelled texts, untruncated, of at most `max_text_bytes` each and `max_bytes` in total. Rows
    with a null id are not sampled, and duplicate rows count as one example. With no confirmed examples, every text
    scores 0. Other columns of either table are not read.
    """
    if not 0 <= prior <= 1:
        raise ValueError(f"the prior must be from 0 to 1, not {prior}")
    toxic_df = sample_by_hash(
        confirmed_df.selectExpr("doc_id", "true AS confirmed"), max_confirmed
    )
    unlabelled_df = sample_by_hash(
        docs.selectExpr("doc_id", "false AS confirmed"), max_unlabelled, seed=1
    )
    sample = collect_sample(
        docs, toxic_df.union(unlabelled_df), max_bytes, max_text_bytes
    )
    texts = sample["text"]
    is_confirmed = sample["confirmed"]
    return train(
        as_bytes(texts.filter(is_confirmed)),
        as_bytes(texts.filter(pc.invert(is_confirmed))),
        prior,
        steps,
    )


def train(
    toxic: pa.Array, unlabelled: pa.Array, prior: float, steps: int
) -> ToxicityClassifier:
    """Minimize the PU risk under the sigmoid loss. Weights are non-negative, so benign text cannot mask an insult."""
    if not (len(toxic) and len(unlabelled) and prior):
        return ToxicityClassifier(
            Vocabulary(np.zeros(0, np.uint64)), np.zeros(0), -np.inf
        )
    toxic = toxic.unique()
    unlabelled = unlabelled.unique()
    vocabulary = _select_discriminative_terms(toxic, unlabelled)
    x_toxic = vocabulary.find(toxic)
    x_unlabelled = vocabulary.find(unlabelled)
    weights = np.zeros(len(vocabulary.codes))
    bias = np.zeros(1)
    optimizer = Adam([weights, bias], 0.15, steps)
    rng = np.random.default_rng(0)
    for _ in range(steps):
        keep_mask = rng.random(len(weights)) >= HIDDEN_SHARE
        logits = (x.times(weights * keep_mask) + bias for x in (x_toxic, x_unlabelled))
        toxic_grad, unlabelled_grad = compute_risk_gradients(*logits, prior)
        weight_grad = x_toxic.column_sums(
            toxic_grad, len(weights)
        ) + x_unlabelled.column_sums(unlabelled_grad, len(weights))
        penalty_grad = prior * (L1_PENALTY + SHRINKAGE * weights / len(toxic))
        optimizer.step(
            [
                weight_grad * keep_mask + penalty_grad,
                toxic_grad.sum() + unlabelled_grad.sum(),
            ]
        )
        np.maximum(weights, 0, out=weights)
    return ToxicityClassifier(
        Vocabulary(vocabulary.codes[weights > 0]), weights[weights > 0], float(bias[0])
    )


def compute_risk_gradients(
    toxic: np.ndarray, unlabelled: np.ndarray, prior: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the non-negative PU training gradients with respect to the toxic and unlabelled logits.

    The negative-class risk is the risk of treating all unlabelled texts as non-toxic, minus the contribution of the
    toxic texts among them. True risk cannot be negative, so a negative estimate indicates overfitting and is
    corrected by gradient ascent.
    """
    toxic = sigmoid(toxic)
    unlabelled = sigmoid(unlabelled)
    toxic_grad = prior * toxic * (1 - toxic) / len(toxic)
    unlabelled_grad = unlabelled * (1 - unlabelled) / len(unlabelled)
    if unlabelled.mean() - prior * toxic.mean() < 0:
        return toxic_grad, -unlabelled_grad
    return -2 * toxic_grad, unlabelled_grad


def _select_discriminative_terms(toxic: pa.Array, unlabelled: pa.Array) -> Vocabulary:
    """Select terms with a significantly higher document frequency in toxic texts than in the corpus."""
    codes, counts = np.unique(
        np.concatenate([codes for _, codes in _extract_terms(toxic)]),
        return_counts=True,
    )
    candidates = Vocabulary(codes[counts >= MIN_TOXIC_TEXTS])
    toxic_counts = candidates.text_counts(toxic)
    unlabelled_counts = candidates.text_counts(unlabelled) + 1
    log_lift = np.log(toxic_counts / (len(toxic) + 1)) - np.log(
        unlabelled_counts / (len(unlabelled) + 2)
    )
    variance = (
        1 / toxic_counts
        - 1 / (len(toxic) + 1)
        + 1 / unlabelled_counts
        - 1 / (len(unlabelled) + 2)
    )
    z_scores = np.where(
        (toxic_counts >= MIN_TOXIC_TEXTS) & (log_lift > np.log(1.5)),
        log_lift / np.sqrt(variance),
        0,
    )
    top_idx = np.argsort(-z_scores, kind="stable")[:MAX_TERMS]
    return Vocabulary(
        np.sort(candidates.codes[top_idx[z_scores[top_idx] >= MIN_EVIDENCE]])
    )


def _extract_terms(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield text indices and term codes: each word's hash, and its byte prefix for each length in STEM_BYTES."""
    row_offset = 0
    for batch in byte_slices(texts):
        lowercased = TextBuffer(batch, lower=True)
        words = lowercased.words(LETTER_OR_DIGIT)
        rows = row_offset + offsets_to_segment_ids(words.offsets)
        lengths = words.ends - words.starts
        yield rows, lowercased.hashes(words)
        prefixes = lowercased.heads(words.starts, lengths)
        for prefix_length in STEM_BYTES:
            eligible_idx = np.flatnonzero(lengths >= prefix_length)
            rows = rows[eligible_idx]
            lengths = lengths[eligible_idx]
            prefixes = prefixes[eligible_idx]
            yield rows, prefixes & BYTE_MASKS[prefix_length]
        row_offset += len(batch)


def _hash_filter_slots(codes: np.ndarray) -> np.ndarray:
    return (
        codes * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - HASH_FILTER_BITS)
    ).view(np.int64)
