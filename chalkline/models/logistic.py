"""Ridge-penalised logistic regression for win probability, fitted globally or per league.

With so few features the Hessian is small, and Newton's method reaches the exact optimum in about six
passes over the games, whereas MLlib's L-BFGS needs dozens.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chalkline.functions.scoring import sigmoid
from chalkline.models.blocks import RowBlocks
from chalkline.models.linear import LinearModel
from chalkline.models.network import logistic
from chalkline.operators.skew import broadcast_if_small, dispatch_by_group_size
from chalkline.runtime import checkpoint, checkpoint_with_metric
from chalkline.schemas import FEATURES

_STATE_SCHEMA = "league_id bigint, weights array<double>, step double"
_CONVERGENCE_TOLERANCE = 1e-7
_MAX_ITERATIONS = 100


def fit_logistic(
    train_df: DataFrame, features: Sequence[str] = FEATURES
) -> LinearModel:
    """Minimise the summed log loss of ``home_win`` plus half the sum of squared weights.

    The intercept is not penalised, so a model can only be fitted if both classes are present.
    """
    penalty = np.r_[0, np.ones(len(features))]
    weights = np.zeros(len(penalty))
    with RowBlocks(train_df, ["1", *features, "home_win"]) as blocks:
        for _ in range(_MAX_ITERATIONS):
            totals = np.zeros(2 + len(weights) * (len(weights) + 1))
            num_wins, num_losses, *derivatives = totals + blocks.total(
                partial(_compute_block_stats, weights)
            )
            if not (num_wins and num_losses):
                return LinearModel(None, {})
            weights, max_step = _newton_step(
                weights, np.reshape(derivatives, (len(weights), -1)), penalty
            )
            if max_step < _CONVERGENCE_TOLERANCE:
                intercept, *coefficients = weights.tolist()
                return LinearModel(intercept, dict(zip(features, coefficients)))
    raise ArithmeticError("The logistic model did not converge")


def fit_league_models(
    train_df: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Fit one model per league, returned as a row of ``intercept`` and ``<feature>_weight`` columns.

    The intercept is also penalised, so even a league with only one class has a unique solution.
    """
    df = train_df.select("league_id", "home_win", *features)
    models = dispatch_by_group_size(
        df,
        ["league_id"],
        in_task=lambda leagues: _fit_leagues_local(leagues, features),
        distributed=lambda leagues: _fit_leagues_distributed(leagues, features),
    )
    weight_columns = ["intercept", *(f"{name}_weight" for name in features)]
    return models.selectExpr(
        "league_id",
        *(f"weights[{i}] AS {name}" for i, name in enumerate(weight_columns)),
    )


def score_league_models(
    games: DataFrame, models: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Add ``home_win_prob`` using each game's league model, defaulting to 0.5 if there is none."""
    log_odds = " + ".join(
        ["intercept", *(f"{name}_weight * {name}" for name in features)]
    )
    home_win_prob = sigmoid(F.expr(f"nvl({log_odds}, 0)")).alias("home_win_prob")
    return games.join(models, "league_id", "left").select(*games.columns, home_win_prob)


def _fit_leagues_local(df: DataFrame, features: Sequence[str]) -> DataFrame:
    def fit_league(league: pa.Table) -> pa.Table:
        inputs, labels = _build_design_matrix(league, features)
        weights = np.zeros(inputs.shape[1])
        for _ in range(_MAX_ITERATIONS):
            weights, max_step = _newton_step(
                weights, _loss_derivatives(inputs, labels, weights)
            )
            if max_step < _CONVERGENCE_TOLERANCE:
                return _build_state_row(league, weights, max_step)
        raise ArithmeticError(
            f"The model of league {league['league_id'][0]} did not converge"
        )

    return df.groupBy("league_id").applyInArrow(fit_league, _STATE_SCHEMA)


def _fit_leagues_distributed(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Fit leagues by summing derivatives per partition, so only the partial sums are shuffled."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, sums = {}, defaultdict(float)
        for batch in batches:
            (inputs, labels), league_ids = (
                _build_design_matrix(batch, features),
                batch["league_id"].to_numpy(),
            )
            for league_id, first_idx in zip(*np.unique(league_ids, return_index=True)):
                weights[league_id], mask = (
                    np.array(batch["weights"][first_idx].as_py()),
                    league_ids == league_id,
                )
                sums[league_id] += _loss_derivatives(
                    inputs[mask], labels[mask], weights[league_id]
                )
        if sums:
            columns = [
                list(sums),
                list(weights.values()),
                [total.ravel() for total in sums.values()],
            ]
            yield pa.record_batch(columns, ["league_id", "weights", "sums"])

    def update_league_weights(partial_sums: pa.Table) -> pa.Table:
        weights = np.array(partial_sums["weights"][0].as_py())
        derivatives = np.sum(partial_sums["sums"].to_pylist(), axis=0).reshape(
            len(weights), -1
        )
        return _build_state_row(partial_sums, *_newton_step(weights, derivatives))

    df = checkpoint(df)
    initial_weights = F.lit([0.0] * (len(features) + 1))
    state, num_leagues = checkpoint_with_metric(
        df.select("league_id").distinct().withColumn("weights", initial_weights)
    )
    for _ in range(_MAX_ITERATIONS):
        partial_sums = df.join(
            broadcast_if_small(state, num_leagues), "league_id"
        ).mapInArrow(
            sum_partition, "league_id bigint, weights array<double>, sums array<double>"
        )
        updated = partial_sums.groupBy("league_id").applyInArrow(
            update_league_weights, _STATE_SCHEMA
        )
        state, max_step = checkpoint_with_metric(updated, "max(step)")
        if max_step < _CONVERGENCE_TOLERANCE:
            return state
    raise ArithmeticError("The models of the largest leagues did not converge")


def _build_design_matrix(
    games: pa.Table | pa.RecordBatch, features: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    columns = [np.ones(len(games)), *(games[name].to_numpy() for name in features)]
    return np.column_stack(columns), games["home_win"].to_numpy()


def _loss_derivatives(
    inputs: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the gradient (first column) and Hessian (remaining columns) of the summed loss."""
    probs = logistic(inputs @ weights)
    return inputs.T @ np.c_[probs - labels, inputs * (probs * (1 - probs))[:, None]]


def _compute_block_stats(weights: np.ndarray, block: np.ndarray) -> np.ndarray:
    inputs, labels = block[:, :-1], block[:, -1]
    return np.r_[
        labels.sum(),
        (1 - labels).sum(),
        _loss_derivatives(inputs, labels, weights).ravel(),
    ]


def _newton_step(
    weights: np.ndarray, derivatives: np.ndarray, penalty: np.ndarray | float = 1.0
) -> tuple[np.ndarray, float]:
    hessian = derivatives[:, 1:] + penalty * np.eye(len(weights))
    step = np.linalg.solve(hessian, derivatives[:, 0] + penalty * weights)
    return weights - step, float(np.abs(step).max())


def _build_state_row(
    league: pa.Table, weights: np.ndarray, max_step: float
) -> pa.Table:
    return pa.table(
        {"league_id": league["league_id"][:1], "weights": [weights], "step": [max_step]}
    )
