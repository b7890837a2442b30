"""Linear-chain conditional random field (CRF) with two labels: inside and outside a span.

See Lafferty, McCallum and Pereira, "Conditional Random Fields", 2001. A label sequence's score is
the sum of the feature weights of its inside tokens, plus `cohesion` for each adjacent pair of
inside tokens. With two labels, and sequences that start and end in the outside state, any
transition matrix reduces to that single weight and a bias.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import isqrt

import numpy as np

from rxtally.llm.arrays import chunk_slices

_SCORE_LIMIT = 30.0
_TOKENS_PER_STEP = 20_000
_TOKENS_PER_PASS = 250_000
_LEARNING_RATE = 0.7


@dataclass
class ChainCRF:
    """Binary linear-chain CRF. `features` holds indices into `weights`, one column per token."""

    weights: np.ndarray
    bias: float
    cohesion: float = 0.0

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        offsets: np.ndarray,
        labels: np.ndarray,
        num_weights: int,
        epochs: int,
    ) -> "ChainCRF":
        """Fit `num_weights` feature weights by maximizing the `labels` likelihood with AdaGrad."""
        model = cls(
            np.zeros(num_weights), np.log((labels.sum() + 0.01) / (len(labels) + 100))
        )
        gradient = np.zeros(num_weights)
        grad_sq_sum = np.full(num_weights, 0.1)
        shared_grad_sq_sum = np.full(2, 100.0)
        for token_slice, batch_offsets in [
            *_iter_minibatches(offsets, _TOKENS_PER_STEP)
        ] * epochs:
            feature_ids = features[:, token_slice]
            y_true = labels[token_slice]
            inside_probs, pair_probs = model.marginals(feature_ids, batch_offsets)
            padded = np.insert(y_true, batch_offsets, False)
            errors = y_true - inside_probs
            shared_grad = np.array(
                [errors.sum(), np.sum(padded[1:] & padded[:-1]) - pair_probs.sum()]
            )
            shared_grad_sq_sum += shared_grad**2
            bias_step, cohesion_step = (
                _LEARNING_RATE * shared_grad / np.sqrt(shared_grad_sq_sum)
            )
            model.bias, model.cohesion = (
                model.bias + bias_step,
                model.cohesion + cohesion_step,
            )
            feature_ids = feature_ids.astype(np.intp).ravel()
            np.add.at(gradient, feature_ids, np.tile(errors, len(features)))
            batch_grad = gradient[feature_ids]
            grad_sq_sum[feature_ids] = updated_sq_sum = (
                grad_sq_sum[feature_ids] + batch_grad**2
            )
            model.weights[feature_ids] += (
                _LEARNING_RATE * batch_grad / np.sqrt(updated_sq_sum)
            )
            gradient[feature_ids] = 0
        model.weights = model.weights.astype(np.float32)
        return model

    def marginals(
        self, features: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute P(token is inside) and P(token and the next are inside) by forward-backward."""
        scores = sum(
            (self.weights.take(row) for row in features), np.float64(self.bias)
        )
        # Insert a zero-odds separator token after each sequence to keep sequences independent.
        odds = np.insert(
            np.exp(scores.clip(-_SCORE_LIMIT, _SCORE_LIMIT)), offsets[1:], 0
        )
        transition = np.exp(self.cohesion)
        forward = _forward_odds(odds, transition)
        backward = np.append(_forward_odds(odds[::-1], transition)[::-1], 0)[1:]
        pair_odds = transition * forward * backward
        normalizer = 1 + forward + backward + pair_odds
        return ((forward + pair_odds) / normalizer)[odds > 0], (pair_odds / normalizer)[
            odds > 0
        ]

    def inside(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each token's inside probability, computed in minibatches to bound memory use."""
        batches = _iter_minibatches(offsets, _TOKENS_PER_PASS)
        probs = (
            self.marginals(features[:, token_slice], batch_offsets)[0]
            for token_slice, batch_offsets in batches
        )
        return np.concatenate([np.zeros(0), *probs])


def _iter_minibatches(
    offsets: np.ndarray, batch_tokens: int
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield the token slice and batch-relative offsets for each minibatch of whole sequences."""
    for chunk in chunk_slices(np.diff(offsets), batch_tokens):
        batch_offsets = offsets[chunk.start : chunk.stop + 1]
        yield slice(batch_offsets[0], batch_offsets[-1]), batch_offsets - batch_offsets[
            0
        ]


def _forward_odds(odds: np.ndarray, transition: float) -> np.ndarray:
    """Compute the odds that each token is inside, given the tokens up to and including it.

    This is a blocked scan: the chain is split into blocks that are processed together, so one long
    sequence costs no more than many short ones. The first pass computes each block's transfer
    matrix, which gives the exact entry odds of every block for the second pass.
    """
    block_size = isqrt(len(odds) // 16) + 1
    blocks = np.pad(odds, (0, -len(odds) % block_size)).reshape(-1, block_size).T.copy()
    outside, inside = np.eye(2)[:, :, None].repeat(blocks.shape[1], axis=2)
    for row in blocks:
        outside, inside = outside + inside, (outside + transition * inside) * row
        outside, inside = outside / outside[0], inside / outside[0]
    entry_odds = [0.0]
    for out_to_in, in_to_in, in_to_out in zip(*inside.tolist(), outside[1].tolist()):
        entry_odds.append(
            (out_to_in + in_to_in * entry_odds[-1]) / (1 + in_to_out * entry_odds[-1])
        )
    prev_odds = np.array(entry_odds[:-1])
    for row in blocks:
        row *= (1 + transition * prev_odds) / (1 + prev_odds)
        prev_odds = row
    return blocks.T.ravel()[: len(odds)]
