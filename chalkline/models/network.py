"""The win probability network: a scaler, two ReLU layers and a sigmoid output."""

from __future__ import annotations

from collections.abc import Hashable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from chalkline.models.scaler import Scaler
from chalkline.schemas import SAVED_MODELS
from chalkline.sources.stores import read_stored, write_table
from chalkline.sources.tables import literal_table

CURRENT_MODEL = "current"

# A weight matrix with one row per unit, and a bias vector.
Layer = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Network:
    """A dense network and the scaler it was trained with, which also defines the feature order."""

    scaler: Scaler
    layers: Sequence[Layer]


def logistic(log_odds: np.ndarray) -> np.ndarray:
    """Compute the sigmoid without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))


def predict_probabilities(network: Network, features: np.ndarray) -> np.ndarray:
    """Return the predicted probability for each row of unscaled features."""
    activations = (features - network.scaler.means) / network.scaler.scales
    for weights, biases in network.layers:
        # Unlike a BLAS product, einsum gives bitwise identical results for identical rows.
        pre_activations = np.einsum("ri,ui->ru", activations, weights) + biases
        activations = np.maximum(pre_activations, 0)
    return logistic(pre_activations[:, 0])


def dense_forward(
    network: Network, inputs: Sequence[Column | str] | None = None
) -> Column:
    """Predict the home-win probability from unscaled inputs, by default the feature columns."""

    def score(*columns: pa.Array) -> pa.Array:
        features = np.column_stack(
            [column.to_numpy(zero_copy_only=False) for column in columns]
        )
        return pa.array(predict_probabilities(network, features), from_pandas=True)

    return F.arrow_udf(score, "double")(*(inputs or network.scaler.features))


def dense_forward_by(
    key_column: Column | str, networks: Mapping[Hashable, Network]
) -> Column:
    """Predict each row's home-win probability with the network selected by ``key_column``."""
    if not networks:
        return F.expr("double(NULL)")
    (feature_names,) = {tuple(network.scaler.features) for network in networks.values()}

    def score(*columns: pa.Array) -> pa.Array:
        keys, *inputs = (column.to_numpy(zero_copy_only=False) for column in columns)
        features = np.column_stack(inputs)
        scores = np.empty(len(keys))
        for key in np.unique(keys):
            mask = keys == key
            scores[mask] = predict_probabilities(networks[key], features[mask])
        return pa.array(scores, from_pandas=True)

    return F.arrow_udf(score, "double")(key_column, *feature_names)


def network_to_df(
    spark: SparkSession, network: Network, name: str = CURRENT_MODEL
) -> DataFrame:
    """Serialise the network as a row of the ``saved_models`` table."""
    (w1, b1), (w2, b2), (w3, b3) = network.layers
    weights = {"w1": w1, "b1": b1, "w2": w2, "b2": b2, "w3": w3[0], "b3": b3[0]}
    record = {
        "model_name": name,
        "feature_names": list(network.scaler.features),
        "means": list(network.scaler.means),
        "scales": list(network.scaler.scales),
        **{column: values.tolist() for column, values in weights.items()},
    }
    return literal_table(spark, [record], SAVED_MODELS)


def get_network(models: DataFrame, name: str = CURRENT_MODEL) -> Network:
    """Look up a network by name in a ``saved_models`` table."""
    row = models.where(models["model_name"] == name).first()
    if row is None:
        raise LookupError(f"No saved model is named {name!r}")
    return _network_from_row(row)


def iter_networks(models: DataFrame) -> Iterator[Network]:
    """Iterate over the networks in a ``saved_models`` table, fetching one partition at a time."""
    return (network for _, network in iter_named_networks(models))


def iter_named_networks(models: DataFrame) -> Iterator[tuple[str, Network]]:
    """Like :func:`iter_networks`, but yield ``(name, network)`` pairs."""
    return (
        (row.model_name, _network_from_row(row)) for row in models.toLocalIterator()
    )


def save_network(
    spark: SparkSession, network: Network, path: str, label: str = "run"
) -> None:
    """Save the scaler, weights and feature order as a single row to keep them in sync."""
    write_table(network_to_df(spark, network), path, label=label)


def load_network(spark: SparkSession, path: str) -> Network:
    """Load the latest network published to ``path``."""
    return get_network(read_stored(spark, path, SAVED_MODELS))


def _network_from_row(row: Row) -> Network:
    layers = [(row.w1, row.b1), (row.w2, row.b2), ([row.w3], [row.b3])]
    return Network(
        Scaler(tuple(row.feature_names), row.means, row.scales),
        [(np.array(weights), np.array(biases)) for weights, biases in layers],
    )
