"""A linear-chain conditional random field (CRF) for binary token tagging."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

# Boundary message for both ends of a chain, uniform over the two tags.
_UNIFORM_MESSAGE = np.full((2, 1), 0.5)


@dataclass(frozen=True)
class LinearChainCrf:
    """Tag 1 weights per hashed feature, and transition weights from tag 0, tag 1 and the start."""

    weights: np.ndarray
    transitions: np.ndarray

    def marginals(self, features: np.ndarray, is_first: np.ndarray) -> np.ndarray:
        """Return each token's probability of tag 1. ``features`` has one index column per token."""
        return self.smooth(self.weights[features].sum(axis=0), is_first)

    def smooth(
        self, emissions: np.ndarray, is_first: np.ndarray, chunk_length: int = 1 << 17
    ) -> np.ndarray:
        """Compute marginals from per-token emission scores, ``chunk_length`` tokens at a time.

        Messages cross chunk boundaries in both directions, so chunking does not affect the result.
        """
        chunks = [
            slice(i, i + chunk_length) for i in range(0, len(emissions), chunk_length)
        ]
        forward = _UNIFORM_MESSAGE
        backward = [_UNIFORM_MESSAGE]
        probs = np.empty(len(emissions))
        for chunk in chunks[:0:-1]:
            factors = _build_factors(
                emissions[chunk], self.transitions, is_first[chunk]
            )
            backward.append(
                _propagate_messages(factors.swapaxes(0, 1)[..., ::-1], backward[-1])[
                    :, [-1]
                ]
            )
        for chunk in chunks:
            chain = emissions[chunk], self.transitions, is_first[chunk]
            probs[chunk] = forward_backward(*chain, forward, backward.pop())[0][
                :, 1
            ].sum(axis=0)
            if backward:
                forward = _propagate_messages(_build_factors(*chain), forward)[:, [-1]]
        return probs


def fit_crf(
    features: np.ndarray,
    is_first: np.ndarray,
    tags: np.ndarray,
    size: int,
    penalty: float,
) -> LinearChainCrf:
    """Fit a CRF over ``size`` possible features by L2-regularised maximum likelihood."""
    active_features, features = np.unique(features, return_inverse=True)
    tags = tags.astype(np.int64)
    observed = np.bincount(
        2 * np.where(is_first, 2, np.roll(tags, 1)) + tags, minlength=6
    )

    def loss_and_grad(params: np.ndarray) -> tuple[float, np.ndarray]:
        emissions = params[6:][features].sum(axis=0)
        pair_probs, log_partition = forward_backward(
            emissions, params[:6].reshape(3, 2), is_first
        )
        start_counts = pair_probs[..., is_first].sum(axis=2)
        expected = np.r_[
            (pair_probs.sum(axis=2) - start_counts).ravel(), start_counts.sum(axis=0)
        ]
        errors = pair_probs[:, 1].sum(axis=0) - tags
        grad = np.r_[
            expected - observed,
            sum(np.bincount(f, errors, len(active_features)) for f in features),
        ]
        loss = (
            log_partition
            - emissions @ tags
            - params[:6] @ observed
            + penalty * params @ params / 2
        )
        return loss, grad + penalty * params

    # Precondition by frequency so that common and rare features are optimised on a similar scale.
    counts = np.r_[
        observed, np.bincount(features.ravel(), minlength=len(active_features))
    ]
    best_params = minimise_lbfgs(loss_and_grad, scales=1 / np.sqrt(1 + counts / 100))
    weights = np.zeros(size)
    weights[active_features] = best_params[6:]
    return LinearChainCrf(weights, best_params[:6].reshape(3, 2))


def forward_backward(
    emissions: np.ndarray,
    transitions: np.ndarray,
    is_first: np.ndarray,
    forward_init: np.ndarray = _UNIFORM_MESSAGE,
    backward_init: np.ndarray = _UNIFORM_MESSAGE,
) -> tuple[np.ndarray, float]:
    """Return pairwise marginals by (previous tag, tag, token), and the log partition function.

    Multiple sequences are processed as one chain: a first token's factor ignores the previous tag.
    """
    if not len(emissions):
        return np.zeros((2, 2, 0)), 0.0
    factors = _build_factors(emissions, transitions, is_first)
    forward = np.hstack(
        [forward_init, _propagate_messages(factors[..., :-1], forward_init)]
    )
    backward = np.hstack(
        [
            backward_init,
            _propagate_messages(factors.swapaxes(0, 1)[..., :0:-1], backward_init),
        ]
    )[:, ::-1]
    pair_scores = forward[:, None] * factors
    log_partition = np.log(pair_scores.sum(axis=(0, 1))).sum()
    pair_scores *= backward
    return pair_scores / pair_scores.sum(axis=(0, 1)), log_partition


def minimise_lbfgs(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    scales: np.ndarray,
    max_iter: int = 80,
) -> np.ndarray:
    """Minimise a convex loss with L-BFGS from the origin. ``loss_fn`` returns (loss, gradient)."""
    params = np.zeros(len(scales))
    loss, grad = loss_fn(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=8)
    for _ in range(max_iter):
        direction, alphas = -grad, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        if history:
            step, grad_diff = history[-1]
            direction *= (
                scales**2 * (step @ grad_diff) / np.sum((scales * grad_diff) ** 2)
            )
        else:
            direction *= scales**2 / max(1, np.linalg.norm(scales * grad))
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step

        while (trial := loss_fn(params + direction))[
            0
        ] > loss + 1e-4 * grad @ direction:
            direction /= 2
        history.append((direction, trial[1] - grad))
        improvement, params, (loss, grad) = loss - trial[0], params + direction, trial
        if not np.isfinite(loss):
            raise FloatingPointError("The loss is no longer finite")
        if improvement <= 1e-4 * max(1, abs(loss)):
            break
    return params


def _build_factors(
    emissions: np.ndarray, transitions: np.ndarray, is_first: np.ndarray
) -> np.ndarray:
    transition_factors = np.exp(transitions)
    factors = np.where(
        is_first, transition_factors[2][:, None], transition_factors[:2, :, None]
    )
    factors[:, 1] *= np.exp(emissions.clip(-100, 100))
    return factors


def _propagate_messages(factors: np.ndarray, initial: np.ndarray) -> np.ndarray:
    """Multiply a message by each prefix product of the factors, normalising each to sum to 1.

    This is a parallel prefix scan: multiply adjacent factors, then recurse on the half-length
    chain. It takes O(n) work in O(log n) array operations for a text of any length.
    """
    length = factors.shape[2]
    messages = np.repeat(initial, length + 1, axis=1)
    if length > 1:
        left = factors[..., 0:-1:2]
        right = factors[..., 1::2]
        products = left[:, :1] * right[0] + left[:, 1:] * right[1]
        messages[:, 2::2] = _propagate_messages(
            products / products.sum(axis=(0, 1)), initial
        )
    odd_messages = (
        messages[0, :-1:2] * factors[0, :, ::2]
        + messages[1, :-1:2] * factors[1, :, ::2]
    )
    messages[:, 1::2] = odd_messages / odd_messages.sum(axis=0)
    return messages[:, 1:]
