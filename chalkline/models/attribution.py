"""Feature attribution with exact Shapley values, using the feature means as the baseline.

With n features, averaging over all n! permutations only requires evaluating the 2^n feature
coalitions. A row's coalitions are scored within the task that holds the row, so no shuffle is
needed.
"""

from __future__ import annotations

from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chalkline.functions.values import aliased_columns
from chalkline.models.network import Network, predict_probabilities

# Maximum number of coalitions per forward pass.
_COALITION_BATCH_SIZE = 1 << 14


def coalition_probabilities(network: Network, features: np.ndarray) -> np.ndarray:
    """Score every coalition per row. Feature i uses its value if bit i is set, else its mean."""
    num_rows, num_features = features.shape
    is_member = (np.arange(1 << num_features)[:, None] >> np.arange(num_features)) & 1
    masked = np.where(is_member, features[:, None, :], network.scaler.means)
    return predict_probabilities(network, masked.reshape(-1, num_features)).reshape(
        num_rows, 1 << num_features
    )


def shapley_values(payoffs: np.ndarray) -> np.ndarray:
    """Compute each feature's mean marginal contribution from payoffs indexed by coalition bitmask."""
    coalitions = np.arange(payoffs.shape[1])
    num_features = payoffs.shape[1].bit_length() - 1
    # Fraction of permutations in which a feature directly follows a given coalition of each size.
    weights = np.array(
        [
            1 / (num_features * comb(num_features - 1, size))
            for size in range(num_features)
        ]
    )
    values = np.empty((len(payoffs), num_features))
    for i in range(num_features):
        without_feature = coalitions[coalitions & (1 << i) == 0]
        marginal_gains = (
            payoffs[:, without_feature | (1 << i)] - payoffs[:, without_feature]
        )
        values[:, i] = np.einsum(
            "rc,c->r", marginal_gains, weights[np.bitwise_count(without_feature)]
        )
    return values


def explain(df: DataFrame, network: Network, *keep_cols: str) -> DataFrame:
    """Return one row per input row and ``feature``, with ``feature_value`` and ``contribution``.

    A row's contributions sum to ``home_win_prob`` minus ``base_prob``, the probability with every
    feature at its mean. A feature at its mean contributes exactly 0.
    """
    feature_names = list(network.scaler.features)

    def compute_attributions(*columns: pa.Array) -> pa.Array:
        features = np.column_stack(
            [column.to_numpy(zero_copy_only=False) for column in columns]
        )
        results = np.empty((len(features), 2 + len(feature_names)))
        batch_size = max(1, _COALITION_BATCH_SIZE >> len(feature_names))
        for start in range(0, len(features), batch_size):
            payoffs = coalition_probabilities(
                network, features[start : start + batch_size]
            )
            results[start : start + batch_size] = np.hstack(
                [payoffs[:, [0, -1]], shapley_values(payoffs)]
            )
        offsets = np.arange(len(results) + 1, dtype=np.int32) * results.shape[1]
        return pa.ListArray.from_arrays(
            offsets, pa.array(results.ravel(), from_pandas=True)
        )

    attributed = df.withColumn(
        "_found", F.arrow_udf(compute_attributions, "array<double>")(*feature_names)
    )
    feature_structs = [
        F.struct(
            *aliased_columns(
                feature=F.lit(name), feature_value=name, contribution=f"_found[{i}]"
            )
        )
        for i, name in enumerate(feature_names, start=2)
    ]
    return attributed.select(
        *keep_cols, "_found", F.inline(F.array(*feature_structs))
    ).selectExpr(
        *keep_cols,
        "feature",
        "feature_value",
        "_found[0] AS base_prob",
        "_found[1] AS home_win_prob",
        "contribution",
    )
