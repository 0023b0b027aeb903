"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, ICML 2001) over hashed features.

State 0 is the majority "outside" label. Every sequence is implicitly preceded and followed by a token in that state.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tillhouse.llm.batches import lengths_to_offsets, concat_ranges
from tillhouse.llm.descent import Adam

SEQUENCES_PER_BATCH = 96


@dataclass
class LinearChainCRF:
    """A CRF with emission weights `weights[feature, state]` and transition scores `transitions[previous, next]`."""

    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, features: np.ndarray) -> np.ndarray:
        """Return emission scores per token and state. `features` has shape (feature templates, tokens)."""
        scores = np.zeros(
            (features.shape[1], len(self.transitions)), self.weights.dtype
        )
        for feature_ids in features:
            scores += self.weights.take(feature_ids, axis=0)
        return scores

    def decode(self, emissions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the most likely states for the sequences concatenated in `emissions`.

        If a token's emission margin for state 0 exceeds any possible transition gain, it has state 0 on the best path.
        These tokens split the sequences into short spans, which are decoded in one batched Viterbi pass.
        """
        two_step_scores = self.transitions[:, :, None] + self.transitions[None]
        max_gain = (two_step_scores - two_step_scores[:, :1]).max(axis=(0, 2))
        is_ambiguous = np.zeros(len(emissions) + 2, bool)
        for state in range(1, len(max_gain)):
            is_ambiguous[1:-1] |= (
                emissions[:, state] + max_gain[state] >= emissions[:, 0]
            )
        is_boundary = is_ambiguous[1:] != is_ambiguous[:-1]
        is_boundary[offsets] = True
        starts = np.flatnonzero(is_boundary & is_ambiguous[1:])
        ends = np.flatnonzero(is_boundary & is_ambiguous[:-1])

        tokens = concat_ranges(starts, ends - starts)
        states = np.zeros(len(emissions), np.int8)
        states[tokens] = self._viterbi(
            emissions[tokens], lengths_to_offsets(ends - starts)
        )
        return states

    def gradients(
        self, features: np.ndarray, states: np.ndarray, offsets: np.ndarray
    ) -> list[np.ndarray]:
        """Compute negative log-likelihood gradients for non-empty sequences with the forward-backward algorithm."""
        scores = self.emissions(features).astype(np.float64)
        exp_emit = np.exp(scores - scores.max(axis=1, keepdims=True))
        exp_trans = np.exp(self.transitions)
        timesteps = _steps(offsets)
        first_tokens = offsets[:-1]
        last_tokens = offsets[1:] - 1
        forward = np.zeros_like(exp_emit)
        backward = np.zeros_like(exp_emit)
        forward[first_tokens, 0], backward[last_tokens] = 1, exp_trans[:, 0]
        for tokens in timesteps[1:]:
            forward[tokens] = _normalize_rows(
                forward[tokens - 1] @ exp_trans * exp_emit[tokens - 1]
            )
        for tokens in reversed(timesteps[1:]):
            backward[tokens - 1] = _normalize_rows(
                (exp_emit[tokens] * backward[tokens]) @ exp_trans.T
            )

        pair_marginals = (
            forward[:, :, None] * exp_trans * (exp_emit * backward)[:, None]
        )
        pair_marginals /= pair_marginals.sum(axis=(1, 2), keepdims=True)
        prev_states = np.roll(states, 1)
        prev_states[first_tokens] = 0
        pair_marginals[np.arange(len(states)), prev_states, states] -= 1
        emit_grad = pair_marginals.sum(axis=1)
        trans_grad = pair_marginals.sum(axis=0)
        trans_grad[:, 0] += emit_grad[last_tokens].sum(axis=0)
        columns = (
            np.bincount(features.ravel(), np.tile(c, len(features)), len(self.weights))
            for c in emit_grad.T
        )
        return [np.column_stack(list(columns)), trans_grad]

    def _viterbi(self, emissions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        timesteps = _steps(offsets)
        last_tokens = offsets[1:] - 1
        best_scores = emissions + self.transitions[0]
        backpointers = np.zeros(emissions.shape, np.int8)
        for tokens in timesteps[1:]:
            scores = best_scores[tokens - 1, :, None] + self.transitions
            best_scores[tokens], backpointers[tokens] = scores.max(axis=1) + emissions[
                tokens
            ], scores.argmax(axis=1)
        states = np.zeros(len(emissions), np.int8)
        states[last_tokens] = (
            best_scores[last_tokens] + self.transitions[:, 0]
        ).argmax(axis=1)
        for tokens in reversed(timesteps[1:]):
            states[tokens - 1] = backpointers[tokens, states[tokens]]
        return states


def train(
    features: np.ndarray,
    states: np.ndarray,
    offsets: np.ndarray,
    shape: tuple[int, int],
    steps: int,
) -> LinearChainCRF:
    """Fit a CRF by maximizing the likelihood of `states`. `shape` is (feature space size, number of states)."""
    feature_ids, reindexed = np.unique(features, return_inverse=True)
    model = LinearChainCRF(
        np.zeros((len(feature_ids), shape[1])), np.zeros((shape[1], shape[1]))
    )
    optimizer = Adam([model.weights, model.transitions], 0.1, steps)
    rng = np.random.default_rng(0)
    lengths = np.diff(offsets)
    for _ in range(steps):
        batch = rng.choice(np.flatnonzero(lengths), SEQUENCES_PER_BATCH)
        tokens = concat_ranges(offsets[batch], lengths[batch])
        weight_grad, trans_grad = model.gradients(
            reindexed[:, tokens], states[tokens], lengths_to_offsets(lengths[batch])
        )
        optimizer.step(
            [weight_grad + 0.002 * model.weights, trans_grad + 0.5 * model.transitions]
        )
    weights = np.zeros(shape, np.float32)
    weights[feature_ids] = model.weights
    return LinearChainCRF(weights, model.transitions)


def _steps(offsets: np.ndarray) -> list[np.ndarray]:
    """Group token indices by timestep: entry t holds token t of every sequence that is long enough."""
    positions = concat_ranges(0, np.diff(offsets))
    return np.split(
        np.argsort(positions, kind="stable"), np.cumsum(np.bincount(positions))[:-1]
    )


def _normalize_rows(rows: np.ndarray) -> np.ndarray:
    return rows / rows.sum(axis=1, keepdims=True)
