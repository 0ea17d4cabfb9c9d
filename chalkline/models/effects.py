"""Ridge-penalised additive effects, fitted independently for each group.

Each observation is modelled as the signed sum of a few named effects, such as one team's offense and
another's defense. The solver is Nesterov's accelerated gradient with the adaptive restart of
O'Donoghue and Candes (2015). Each effect's step is scaled by its observation count, so the number of
iterations depends on the games per team, not the number of teams. No matrix is ever materialised.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chalkline.functions.values import aliased_columns
from chalkline.models.network import logistic
from chalkline.operators.ordered import over
from chalkline.operators.skew import dispatch_by_group_size
from chalkline.runtime import checkpoint, checkpoint_with_metric
from chalkline.schemas import to_ddl

_CONVERGENCE_TOLERANCE = 1e-10

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Loss:
    """A loss's inverse link function, in NumPy and in SQL, and that function's maximum slope."""

    mean: Callable[[np.ndarray], np.ndarray]
    mean_sql: str
    slope: float


SQUARED_LOSS = Loss(np.asarray, "{}", 1.0)
LOG_LOSS = Loss(logistic, "1 / (1 + exp(-{}))", 0.25)


def fit_effects(
    observations: DataFrame,
    keys: Sequence[str],
    label: str,
    terms: Mapping[str, int],
    loss: Loss,
) -> DataFrame:
    """Return the fitted ``effect`` for each group and observed ``term``.

    ``terms`` maps SQL expressions that name an effect to its sign. The objective is the summed loss
    (half the squared error, or the log loss) plus an L2 penalty of half the sum of squared effects.
    """
    signs = {f"term_{i}": sign for i, sign in enumerate(terms.values())}
    df = observations.select(
        *keys, *aliased_columns(label=f"double({label})", **dict(zip(signs, terms)))
    )
    return dispatch_by_group_size(
        df,
        keys,
        in_task=lambda groups: _fit_effects_local(groups, keys, signs, loss),
        distributed=lambda groups: _fit_effects_distributed(groups, keys, signs, loss),
    )


def _momentum(steps_since_restart: int) -> float:
    return steps_since_restart / (steps_since_restart + 3)


def _has_converged(max_step: float) -> bool:
    if not np.isfinite(max_step):
        raise FloatingPointError(
            "The effects are not finite, so a label is NaN or infinite"
        )
    return max_step <= _CONVERGENCE_TOLERANCE


def _fit_effects_local(
    df: DataFrame, keys: Sequence[str], signs: Mapping[str, int], loss: Loss
) -> DataFrame:
    """Fit all groups in an Arrow batch as a single problem, since they share no effects."""

    def fit_batch(groups: pa.Table) -> pa.Table:
        term_names = pa.concat_arrays(
            [groups[column].combine_chunks() for column in signs]
        )
        encoded_terms = term_names.dictionary_encode()
        group_ids = np.tile(_group_start_mask(groups, keys).cumsum(), len(signs))
        effect_ids = (
            group_ids * len(encoded_terms.dictionary) + encoded_terms.indices.to_numpy()
        )
        _, first_idx, effect_idx = np.unique(
            effect_ids, return_index=True, return_inverse=True
        )
        term_signs = np.array(list(signs.values()), float)
        effects = _solve_effects(
            effect_idx.reshape(len(signs), -1),
            term_signs,
            groups["label"].to_numpy(),
            loss,
        )
        group_keys = groups.select(keys).take(first_idx % len(groups))
        return group_keys.append_column(
            "term", term_names.take(first_idx)
        ).append_column("effect", [effects])

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for groups in _rebatch_by_group(batches, keys):
            yield from fit_batch(groups).to_batches()

    output_schema = to_ddl(
        dict(df.select(*keys).dtypes) | {"term": "string", "effect": "double"}
    )
    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(fit_partition, output_schema)
    )


def _solve_effects(
    effect_idx: np.ndarray, signs: np.ndarray, labels: np.ndarray, loss: Loss
) -> np.ndarray:
    """Solve for the effects. ``effect_idx`` indexes them and has shape (terms, observations)."""
    flat_idx = effect_idx.ravel()
    curvature_bound = 1 + loss.slope * len(signs) * np.bincount(flat_idx)
    effects = np.zeros(len(curvature_bound))
    velocity = 0.0
    steps_since_restart = 0
    while True:
        lookahead = effects + _momentum(steps_since_restart) * velocity
        errors = loss.mean(signs @ lookahead[effect_idx]) - labels
        gradient = lookahead + np.bincount(flat_idx, np.outer(signs, errors).ravel())
        updated = lookahead - gradient / curvature_bound
        effects, velocity = updated, updated - effects
        steps_since_restart = 0 if gradient @ velocity > 0 else steps_since_restart + 1
        if _has_converged(np.abs(gradient / curvature_bound).max()):
            return effects


def _fit_effects_distributed(
    df: DataFrame, keys: Sequence[str], signs: Mapping[str, int], loss: Loss
) -> DataFrame:
    """Run the same solver on a DataFrame of effects, with one join and two aggregations per step."""
    effect_keys = [*keys, "term"]
    stack_args = ", ".join(f"{column}, {sign}" for column, sign in signs.items())
    observations = df.selectExpr("*", "monotonically_increasing_id() AS observation")
    unpivoted = checkpoint(
        observations.selectExpr(
            *keys,
            "observation",
            "label",
            f"stack({len(signs)}, {stack_args}) AS (term, sign)",
        )
    )
    curvature_bound_sql = f"1 + {loss.slope * len(signs)}D * count(*)"
    state = checkpoint(
        unpivoted.groupBy(*effect_keys).agg(
            *aliased_columns(stiffness=curvature_bound_sql, effect="0D", velocity="0D")
        )
    )
    prediction_sql = loss.mean_sql.format(f"sum(sign * ahead) {over(['observation'])}")
    steps_since_restart = 0
    while True:
        lookahead = state.selectExpr(
            *effect_keys,
            "stiffness",
            "effect",
            f"effect + {_momentum(steps_since_restart)!r}D * velocity AS ahead",
        )
        errors = unpivoted.join(lookahead, effect_keys).selectExpr(
            "*", f"{prediction_sql} - label AS error"
        )
        gradients = errors.groupBy(*lookahead.columns).agg(
            *aliased_columns(gradient="ahead + sum(sign * error)")
        )
        updated = gradients.selectExpr(
            *effect_keys,
            "stiffness",
            "gradient",
            "ahead - gradient / stiffness - effect AS velocity",
            "ahead - gradient / stiffness AS effect",
        )
        state, metrics = checkpoint_with_metric(
            updated,
            "struct(sum(gradient * velocity) AS uphill, max(abs(gradient / stiffness)) AS step)",
        )
        steps_since_restart = 0 if metrics.uphill > 0 else steps_since_restart + 1
        logger.info("The step moved effects by up to %g", metrics.step)
        if _has_converged(metrics.step):
            return state.select(*effect_keys, "effect")


def _group_start_mask(table: pa.Table, keys: Sequence[str]) -> np.ndarray:
    columns = (table[key].to_numpy() for key in keys)
    return np.r_[
        True, np.any([values[1:] != values[:-1] for values in columns], axis=0)
    ]


def _rebatch_by_group(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.Table]:
    """Rebatch a stream sorted by ``keys`` so that no group spans multiple batches."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*pending, batch])
        last_group_start = np.flatnonzero(_group_start_mask(table, keys))[-1]
        if last_group_start > 0:
            yield table.slice(0, last_group_start)
        pending = table.slice(last_group_start).to_batches()
    if pending:
        yield pa.Table.from_batches(pending)
