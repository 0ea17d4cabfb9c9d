"""Pregame team form and rest features. History carries over between seasons.

The operators take one narrow row per team and game, and share one shuffle and sort. Apply them with
:func:`~chalkline.operators.timelines.apply_team_history_transforms`, which handles skewed teams.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chalkline.functions.values import aliased_columns
from chalkline.operators.ordered import OrderedGroups, fold_in_order, linear_recurrence
from chalkline.operators.sides import stack_sides
from chalkline.operators.skew import SLICE
from chalkline.operators.timelines import (
    apply_team_history_transforms,
    with_rolling_aggregates,
)
from chalkline.runtime import checkpoint
from chalkline.schemas import (
    EWMA_FORM,
    GAME_ORDER,
    MEASURES,
    ROLLING_FORM,
    TEAM_KEY,
    to_ddl,
)

FORM_GAMES = 3
EWMA_SPANS = (3, 7)
DEFAULT_REST_DAYS = 7

# Maps the metric name used in the form columns to its source column.
FORM_METRICS = {
    "epa": "epa_per_play",
    "success": "success_rate",
    "turnovers": "turnovers",
}

# A team's pregame form plus the state needed for incremental updates: the metrics of the last
# few games, and the number of games since each metric was last non-null.
FORM_STATE_SCHEMA = {
    **dict.fromkeys(ROLLING_FORM + EWMA_FORM, "double"),
    "last_game_date": "date",
    "days_rest": "int",
    "earlier": f"array<struct<{to_ddl({name: MEASURES[name] for name in FORM_METRICS.values()})}>>",
    **{f"age_{name}": "bigint" for name in FORM_METRICS},
}


def team_games(box_scores: DataFrame) -> DataFrame:
    """Unpivot box scores into two rows per game, with each side's team and form input metrics."""
    game_cols = ["game_id", "league_id", "game_date"]
    return stack_sides(box_scores, game_cols, own=["team", *FORM_METRICS.values()])


def lagged_rolling_mean(
    sides: DataFrame,
    measures: Mapping[str, str] = FORM_METRICS,
    games: int = FORM_GAMES,
) -> DataFrame:
    """Add ``rolling_<name>``, the mean of the previous games. Nulls count toward window size."""
    mean_exprs = {
        f"rolling_{name}": f"avg({column})" for name, column in measures.items()
    }
    return with_rolling_aggregates(sides, games, 1, **mean_exprs)


def rest_days(sides: DataFrame, default: int = DEFAULT_REST_DAYS) -> DataFrame:
    """Add ``last_game_date`` and uncapped ``days_rest`` (``default`` for a team's first game)."""
    with_last_date = with_rolling_aggregates(
        sides, 1, 1, last_game_date="last(game_date)"
    )
    return with_last_date.selectExpr(
        "*", f"coalesce(datediff(game_date, last_game_date), {default}) AS days_rest"
    )


def lagged_ewma(
    sides: DataFrame,
    measures: Mapping[str, str] = FORM_METRICS,
    spans: Sequence[int] = EWMA_SPANS,
) -> DataFrame:
    """Add ``ewma_<name>_<span>``, the exponentially weighted moving average of all prior games.

    With ``a = 2 / (span + 1)``, the first value initializes the mean ``m``. A value ``x`` observed
    ``d`` games after the previous one updates it to ``(w*m + a*x) / (w + a)``, where
    ``w = (1 - a)**d``, so games with a null value also decay the weight of the previous mean.
    """
    if SLICE in sides.columns:
        return _ewma_across_slices(sides, measures, spans)
    output_cols = [f"ewma_{name}_{span}" for name in measures for span in spans]

    def compute_ewma(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        accumulators = [[_EwmaAccumulator(span) for span in spans] for _ in measures]
        for batch in batches:
            is_team_start, *columns = (
                array.to_numpy(zero_copy_only=False) for array in batch
            )
            team_idx = np.cumsum(is_team_start)
            means = [
                pa.array(accumulator.before_each(team_idx, values), from_pandas=True)
                for values, span_accumulators in zip(columns, accumulators)
                for accumulator in span_accumulators
            ]
            yield pa.StructArray.from_arrays(means, output_cols)

    input_exprs = [f"double({column})" for column in measures.values()]
    return fold_in_order(
        sides, TEAM_KEY, GAME_ORDER, input_exprs, compute_ewma, output_cols
    )


def pregame_form(
    sides: DataFrame,
    measures: Mapping[str, str] = FORM_METRICS,
    games: int = FORM_GAMES,
) -> DataFrame:
    """Add the lagged rolling means, lagged EWMAs and rest days."""
    return lagged_ewma(rest_days(lagged_rolling_mean(sides, measures, games)), measures)


def resume_form(sides: DataFrame, standing: DataFrame) -> DataFrame:
    """Add the ``FORM_STATE_SCHEMA`` columns to new games, resuming from each team's saved state.

    A team's state is its row in ``standing``, if any, from an earlier call to this function. Games
    before that row are replaced by synthetic rows holding only the required history: the last few
    metric values, and each EWMA as a single value at the position of its last non-null input.
    """
    ewma_inputs = {
        (name, span): f"_{name}_{span}" for name in FORM_METRICS for span in EWMA_SPANS
    }
    metric_cols = list(FORM_METRICS.values())
    age_cols = [f"age_{name}" for name in FORM_METRICS]
    lookback = f"int(greatest({FORM_GAMES}, {', '.join(age_cols)}))"
    synthetic_rows = standing.selectExpr(
        "*", f"explode(sequence(1, {lookback})) AS back"
    ).selectExpr(
        *TEAM_KEY,
        "game_date - back AS game_date",
        *(
            f"get(earlier, size(earlier) - back).{name} AS {name}"
            for name in metric_cols
        ),
        *(
            f"IF(back = age_{metric}, ewma_{metric}_{span}, NULL) AS {name}"
            for (metric, span), name in ewma_inputs.items()
        ),
    )
    game_rows = sides.selectExpr("*", "true AS _is_wanted").unionByName(
        standing.select(*TEAM_KEY, *GAME_ORDER, *metric_cols), allowMissingColumns=True
    )
    with_inputs = game_rows.select(
        "*",
        *aliased_columns(
            **{name: FORM_METRICS[metric] for (metric, _), name in ewma_inputs.items()}
        ),
    )

    def add_state_columns(df: DataFrame) -> DataFrame:
        observed_game_exprs = (
            f"nvl2({ewma_inputs[name, EWMA_SPANS[0]]}, game_no, NULL)"
            for name in FORM_METRICS
        )
        team_groups = OrderedGroups(df, TEAM_KEY, GAME_ORDER)
        df = team_groups.with_latest_before(
            **dict(zip(age_cols, observed_game_exprs))
        ).rows
        df = df.withColumns(
            {age_col: df["game_no"] - df[age_col] for age_col in age_cols}
        )
        history_expr = f"collect_list(struct({', '.join(metric_cols)}))"
        return with_rolling_aggregates(df, FORM_GAMES, 1, earlier=history_expr)

    ewma_transforms = (
        partial(
            lagged_ewma,
            measures={metric: ewma_inputs[metric, span] for metric in FORM_METRICS},
            spans=[span],
        )
        for span in EWMA_SPANS
    )
    history = with_inputs.unionByName(synthetic_rows, allowMissingColumns=True)
    with_form = apply_team_history_transforms(
        history, add_state_columns, lagged_rolling_mean, rest_days, *ewma_transforms
    )
    return with_form.where("_is_wanted").select(*sides.columns, *FORM_STATE_SCHEMA)


def next_game_form(standing: DataFrame, *keep_cols: str) -> DataFrame:
    """Compute each team's form for its next game from its latest :func:`resume_form` row."""
    upcoming = standing.selectExpr(*TEAM_KEY, *keep_cols, "game_date + 1 AS game_date")
    return resume_form(upcoming, standing)


def _ewma_across_slices(
    sides: DataFrame, measures: Mapping[str, str], spans: Sequence[int]
) -> DataFrame:
    """Compute lagged EWMAs across the slices of a team's history as a linear recurrence.

    Given the gap since the previous non-null value, each game is an affine update of the mean.
    """
    observed_game_exprs = {
        f"_{name}_no": f"nvl2({column}, game_no, NULL)"
        for name, column in measures.items()
    }
    recurrences, ewma_exprs = {}, []
    for (name, column), span in product(measures.items(), spans):
        alpha = 2 / (span + 1)
        ewma_col = f"ewma_{name}_{span}"
        weight = f"nvl(pow({1 - alpha}D, game_no - _{name}_no), 0)"
        decay = f"nvl2({column}, {weight} / ({weight} + {alpha}D), 1)"
        recurrences[ewma_col] = (decay, f"(1 - {decay}) * nvl({column}, 0)")
        ewma_exprs.append(f"nvl2(_{name}_no, {ewma_col}, NULL) AS {ewma_col}")
    team_groups = OrderedGroups(
        checkpoint(sides), TEAM_KEY, GAME_ORDER
    ).with_latest_before(**observed_game_exprs)
    return team_groups.with_recurrences_before(**recurrences).rows.selectExpr(
        *sides.columns, *ewma_exprs
    )


class _EwmaAccumulator:
    """Tracks a single EWMA across consecutive batches of sorted team games."""

    def __init__(self, span: int):
        self.alpha = 2 / (span + 1)
        # State carried between batches: the last team's mean and the row offset of its last
        # non-null value, relative to the start of the next batch.
        self.mean, self.row = np.nan, -1

    def before_each(self, team_idx: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Return the EWMA before each row and update the state for the next batch.

        ``team_idx`` numbers the batch's teams, with 0 for a team continued from the previous batch.
        """
        offsets = np.r_[self.row, np.arange(len(values))]
        team_idx = np.r_[0, team_idx]
        values = np.r_[self.mean, values]
        valid_idx = np.flatnonzero(~np.isnan(values))
        if len(valid_idx) == 0:
            return values[1:]
        weight = (1 - self.alpha) ** np.diff(offsets[valid_idx])
        decay = np.r_[
            0,
            np.where(
                np.diff(team_idx[valid_idx]) == 0, weight / (weight + self.alpha), 0
            ),
        ]
        means = linear_recurrence(decay, (1 - decay) * values[valid_idx])

        last_valid = (
            np.searchsorted(valid_idx, np.arange(len(values)), side="right") - 1
        )
        filled_means = np.where(
            (last_valid >= 0) & (team_idx[valid_idx[last_valid]] == team_idx),
            means[last_valid],
            np.nan,
        )
        self.mean, self.row = filled_means[-1], offsets[valid_idx[-1]] - offsets[-1] - 1
        return np.where(np.diff(team_idx) == 0, filled_means[:-1], np.nan)
