"""Data-parallel training of the win network, implemented here because MLlib has no ReLU layers.

In each pass, every task computes the gradient over its games, Spark sums the gradients, and Adam
takes one step. The result is therefore independent of partitioning and row order. Multiple networks
share the same passes, so a hyperparameter search needs no more Spark jobs than a single network.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame

from chalkline.functions.scoring import PROBABILITY_EPSILON
from chalkline.models.blocks import RowBlocks
from chalkline.models.network import Layer, Network, logistic
from chalkline.models.scaler import Scaler
from chalkline.operators.metrics import ROC_THRESHOLDS
from chalkline.operators.splits import IS_FIT, IS_VALIDATION
from chalkline.sources.tables import literal_table

HIDDEN_SIZES = (64, 32)
EPOCHS = 50
LEARNING_RATE = 0.004

HISTORY_SCHEMA = {
    "model": "string",
    "pass_no": "int",
    "fit_loss": "double",
    "fit_auc": "double",
    "validation_loss": "double",
    "validation_auc": "double",
}

_FIT, _VALIDATION = 1, 2
_NUM_BUCKETS = ROC_THRESHOLDS - 1
# Metric vector layout: summed loss, negative counts per bucket, then positive counts per bucket.
_METRIC_VECTOR_SIZE = 1 + 2 * _NUM_BUCKETS


@dataclass(frozen=True)
class Trial:
    """Training config for one network. ``fit`` and ``validation`` are SQL filters for its splits."""

    scaler: Scaler
    hidden: Sequence[int] = HIDDEN_SIZES
    fit: str = IS_FIT
    validation: str = IS_VALIDATION

    @property
    def sizes(self) -> tuple[int, ...]:
        """The number of units in each layer, starting with the input layer."""
        return (len(self.scaler.features), *self.hidden, 1)


def train_networks(
    games: DataFrame,
    trials: Mapping[str, Trial],
    passes: int = EPOCHS,
    learning_rate: float = LEARNING_RATE,
    seed: int = 0,
) -> tuple[dict[str, Network], DataFrame]:
    """Minimise each trial's binary cross-entropy on ``home_win``; all must use the same features.

    Returns the networks by name, and their loss and AUC after every pass. Validation games are used
    only for evaluation, and games that no trial selects are filtered out.
    """
    (features,) = {tuple(trial.scaler.features) for trial in trials.values()}
    split_exprs = [
        f"CASE WHEN {trial.fit} THEN {_FIT} WHEN {trial.validation} THEN {_VALIDATION} END"
        for trial in trials.values()
    ]
    selected_games = games.filter(f"coalesce({', '.join(split_exprs)}) IS NOT NULL")
    optimisers = {
        name: _Adam(_initial_weights(trial.sizes, seed))
        for name, trial in trials.items()
    }
    setups = [
        (trial.sizes, trial.scaler.means, trial.scaler.scales)
        for trial in trials.values()
    ]
    end_offsets = np.cumsum(
        [
            2 * _METRIC_VECTOR_SIZE + len(optimiser.weights)
            for optimiser in optimisers.values()
        ]
    )

    history = []
    with RowBlocks(selected_games, [*features, "home_win", *split_exprs]) as blocks:
        # Metrics are computed before each update, so the final weights need one extra pass.
        for epoch in range(passes + 1):
            weights = [optimiser.weights for optimiser in optimisers.values()]
            totals = np.zeros(end_offsets[-1]) + blocks.total(
                partial(_compute_block_stats, setups, weights)
            )
            for (name, optimiser), total in zip(
                optimisers.items(), np.split(totals, end_offsets[:-1])
            ):
                fit_metrics, val_metrics, gradient = np.split(
                    total, [_METRIC_VECTOR_SIZE, 2 * _METRIC_VECTOR_SIZE]
                )
                if not fit_metrics.any():
                    raise ValueError(
                        f"There are no games to fit the network {name!r} on"
                    )
                if epoch > 0:
                    values = (
                        name,
                        epoch,
                        *_loss_and_auc(fit_metrics),
                        *_loss_and_auc(val_metrics),
                    )
                    history.append(dict(zip(HISTORY_SCHEMA, values)))
                if epoch < passes:
                    decayed_rate = (
                        learning_rate * (1 + np.cos(np.pi * epoch / passes)) / 2
                    )
                    optimiser.step(gradient / fit_metrics[1:].sum(), decayed_rate)

    networks = {
        name: Network(
            trial.scaler, unflatten_layers(optimisers[name].weights, trial.sizes)
        )
        for name, trial in trials.items()
    }
    return networks, literal_table(games.sparkSession, history, HISTORY_SCHEMA)


def flatten_layers(layers: Sequence[Layer]) -> np.ndarray:
    """Concatenate all weights and biases into one flat array."""
    return np.concatenate([params.ravel() for layer in layers for params in layer])


def unflatten_layers(vector: np.ndarray, sizes: Sequence[int]) -> list[Layer]:
    """Rebuild the layers from a flat array; the inverse of :func:`flatten_layers`."""
    layers = []
    for fan_in, fan_out in pairwise(sizes):
        weights, biases, vector = np.split(
            vector, [fan_out * fan_in, fan_out * (fan_in + 1)]
        )
        layers.append((weights.reshape(fan_out, fan_in), biases))
    return layers


def loss_gradient(
    layers: Sequence[Layer], scaled_features: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the predicted probabilities and the backpropagated gradient of the summed loss."""
    *activations, probabilities = _forward_pass(layers, scaled_features)
    error = (probabilities - labels)[:, None]
    gradients = []
    for (weights, _), activation in zip(reversed(layers), reversed(activations)):
        gradients.insert(0, (error.T @ activation, error.sum(axis=0)))
        if activation is not scaled_features:
            error = np.dot(error, weights)
            error *= activation > 0
    return probabilities, flatten_layers(gradients)


class _Adam:
    """The Adam optimiser (Kingma and Ba, 2015), with the paper's default decay rates."""

    def __init__(self, weights: np.ndarray):
        self.weights = weights
        self._mean = 0.0
        self._square = 0.0
        self._steps = 0

    def step(self, gradient: np.ndarray, learning_rate: float) -> None:
        self._steps += 1
        self._mean = 0.9 * self._mean + 0.1 * gradient
        self._square = 0.999 * self._square + 0.001 * gradient**2
        gradient_mean = self._mean / (1 - 0.9**self._steps)
        gradient_rms = np.sqrt(self._square / (1 - 0.999**self._steps))
        self.weights = self.weights - learning_rate * gradient_mean / (
            gradient_rms + 1e-8
        )


def _initial_weights(sizes: Sequence[int], seed: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    return flatten_layers(
        [
            (
                rng.normal(0, np.sqrt(2 / (fan_in + fan_out)), (fan_out, fan_in)),
                np.zeros(fan_out),
            )
            for fan_in, fan_out in pairwise(sizes)
        ]
    )


def _forward_pass(
    layers: Sequence[Layer], scaled_features: np.ndarray
) -> list[np.ndarray]:
    *hidden_layers, (weights, biases) = layers
    activations = [scaled_features]
    for hidden_weights, hidden_biases in hidden_layers:
        pre_activations = activations[-1] @ hidden_weights.T
        pre_activations += hidden_biases
        activations.append(np.maximum(pre_activations, 0, out=pre_activations))
    return [*activations, logistic(activations[-1] @ weights[0] + biases[0])]


def _compute_block_stats(
    setups: Sequence[tuple], weights: Sequence[np.ndarray], block: np.ndarray
) -> np.ndarray:
    """Return each trial's fit metrics, validation metrics and gradient in one flat array."""
    num_features = block.shape[1] - len(setups) - 1
    features = block[:, :num_features]
    labels = block[:, num_features]
    splits = block[:, num_features + 1 :].T
    stats = []
    for (sizes, means, scales), vector, split in zip(setups, weights, splits):
        layers = unflatten_layers(vector, sizes)
        scaled_features = (features - np.array(means, float)) / scales
        fit_mask = split == _FIT
        val_mask = split == _VALIDATION
        fit_probs, gradient = loss_gradient(
            layers, scaled_features[fit_mask], labels[fit_mask]
        )
        val_probs = _forward_pass(layers, scaled_features[val_mask])[-1]
        stats += [
            _compute_metric_vector(fit_probs, labels[fit_mask]),
            _compute_metric_vector(val_probs, labels[val_mask]),
            gradient,
        ]
    return np.concatenate(stats)


def _compute_metric_vector(probabilities: np.ndarray, labels: np.ndarray) -> np.ndarray:
    clipped = np.clip(probabilities, PROBABILITY_EPSILON, 1 - PROBABILITY_EPSILON)
    loss = -np.log(np.where(labels == 1, clipped, 1 - clipped)).sum()
    buckets = (
        np.maximum(np.ceil(_NUM_BUCKETS * probabilities), 1) - 1 + _NUM_BUCKETS * labels
    )
    return np.r_[loss, np.bincount(buckets.astype(int), minlength=2 * _NUM_BUCKETS)]


def _loss_and_auc(measures: np.ndarray) -> tuple[float | None, float | None]:
    negatives, positives = np.split(measures[1:], 2)
    num_games = positives.sum() + negatives.sum()
    num_pairs = positives.sum() * negatives.sum()
    concordant_pairs = positives @ (negatives.cumsum() - negatives / 2)
    return (measures[0] / num_games if num_games else None), (
        concordant_pairs / num_pairs if num_pairs else None
    )
