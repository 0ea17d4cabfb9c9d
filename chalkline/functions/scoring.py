"""Per-game loss metrics and predictions derived from a home-win probability."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chalkline.functions.values import ColumnOrName, as_column

# Clip probabilities this far from 0 and 1 so that a confident wrong prediction has a finite loss.
PROBABILITY_EPSILON = 1e-7


def cross_entropy(probability: ColumnOrName, outcome: ColumnOrName) -> Column:
    """Compute the log loss for one game."""
    clipped = F.least(
        F.greatest(probability, F.lit(PROBABILITY_EPSILON)),
        F.lit(1 - PROBABILITY_EPSILON),
    )
    likelihood = F.when(as_column(outcome) == 1, clipped).otherwise(1 - clipped)
    return F.when(F.isnotnull(probability), -F.ln(likelihood))


def squared_error(probability: ColumnOrName, outcome: ColumnOrName) -> Column:
    """Compute the Brier score for one game."""
    return F.pow(as_column(probability) - as_column(outcome), 2)


def sigmoid(log_odds: ColumnOrName) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + F.exp(F.negative(log_odds)))


def predicted_winner(
    home_win_prob: ColumnOrName, home_team: ColumnOrName, away_team: ColumnOrName
) -> Column:
    """Return the favoured team, or null if the probability is exactly 0.5."""
    probability = as_column(home_win_prob)
    home_pick = F.when(probability > 0.5, as_column(home_team))
    return home_pick.when(probability < 0.5, as_column(away_team))


def confidence(home_win_prob: ColumnOrName) -> Column:
    """Return the absolute difference in win probabilities, from 0 (even) to 1 (certain)."""
    return F.abs(as_column(home_win_prob) - 0.5) * 2
