"""Chronological splits, so a model is always evaluated on games later than its training data."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame

from chalkline.operators.features import feature_matrix
from chalkline.operators.ordered import global_index
from chalkline.schemas import FEATURES, GAME_ORDER

TRAIN_SHARE = 0.8
VALIDATION_SHARE = 0.2

IS_FIT = "split = 'fit'"
IS_VALIDATION = "split = 'validation'"
IS_TRAINING = "split != 'test'"
IS_TEST = "split = 'test'"


def chronological_index(games: DataFrame) -> DataFrame:
    """Add ``time_index``, a zero-based index across all leagues ordered by game date and id."""
    return global_index(games, GAME_ORDER, "time_index")[0]


def time_split(
    games: DataFrame, train: float = TRAIN_SHARE, validation: float = VALIDATION_SHARE
) -> DataFrame:
    """Add ``time_index`` and ``split``. Split boundaries are exact and may fall within a date.

    The first ``train`` fraction of games is for training and the rest are ``test``. Of the training
    games, the last ``validation`` fraction is ``validation`` and the rest are ``fit``.
    """
    indexed, game_count = global_index(games, GAME_ORDER, "time_index")
    train_count = int(game_count * Fraction(str(train)))
    fit_count = int(train_count * (1 - Fraction(str(validation))))
    return indexed.selectExpr(
        "*",
        f"""CASE WHEN time_index < {fit_count} THEN 'fit'
                 WHEN time_index < {train_count} THEN 'validation'
                 ELSE 'test' END AS split""",
    )


def training_matrix(features: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the features, label and split per game, checkpointed so that reuse is cheap."""
    game_columns = ["game_id", "league_id", "season", "game_date"]
    value_columns = [*FEATURES, "home_win", *extra_columns]
    matrix = time_split(feature_matrix(features.select(*game_columns, *value_columns)))
    return matrix.select(*game_columns, "time_index", "split", *value_columns)
