"""Feature engineering from plays: box scores, form, ratings, the feature table and its splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chalkline.models.scaler import apply_scaler, fit_scaler, scaler_to_df
from chalkline.operators import elo, features, form, games
from chalkline.operators.splits import IS_TRAINING
from chalkline.operators.timelines import apply_team_history_transforms
from chalkline.plans.dataset import Dataset
from chalkline.runtime import checkpoint, resolve_output_folder
from chalkline.schemas import EWMA_FORM, FEATURES, ROLLING_FORM, both_sides
from chalkline.sources import stores

TUNED_FORM_GAMES = 5

_SIDE_COLUMNS = ("game_id", "side", "league_id", "team")


def team_game_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute offensive stats per team and regular-season game."""
    return games.team_game_stats(Dataset(spark, data_dir).plays)


def game_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the teams, date, score and home-win label of every regular-season game."""
    return Dataset(spark, data_dir).games


def team_rolling_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's three-game rolling form and rest days before every game."""
    team_games = form.team_games(Dataset(spark, data_dir).box_scores)
    sides = apply_team_history_transforms(
        team_games, form.lagged_rolling_mean, form.rest_days
    )
    metric_columns = form.FORM_METRICS.values()
    return sides.select(
        *_SIDE_COLUMNS,
        "game_date",
        *metric_columns,
        *ROLLING_FORM,
        "last_game_date",
        "days_rest",
    )


def team_ewma_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's exponentially weighted form before every game."""
    sides = apply_team_history_transforms(
        form.team_games(Dataset(spark, data_dir).box_scores), form.lagged_ewma
    )
    return sides.select(*_SIDE_COLUMNS, *EWMA_FORM)


def elo_pregame_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both sides' pre-game Elo ratings and the home side's expected result."""
    ratings = features.elo_diff(
        elo.elo_ratings(Dataset(spark, data_dir).games.select(*elo.ELO_INPUTS))
    )
    return ratings.select(
        "game_id", "league_id", *both_sides("elo_pre"), "home_expected", "elo_diff"
    )


def build_game_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and write the per-game feature table, then read it back and return it."""
    path = f"{resolve_output_folder(spark, output_dir)}/features"
    stores.write_features(Dataset(spark, data_dir).features, path)
    return stores.read_features(spark, path)


def tuned_game_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    form_games: int = TUNED_FORM_GAMES,
) -> DataFrame:
    """Write the feature table using each league's best Elo parameters and the given form window.

    Returns the parameters, ratings and features read back from storage. The parameters are tuned on
    all of a league's games, so this leakage makes test metrics on the table slightly optimistic.
    """
    box_scores = checkpoint(Dataset(spark, data_dir).box_scores)
    best_params = elo.parameter_search(box_scores).filter("is_best")
    tuned = features.features_by_league_settings(box_scores, best_params, form_games)
    stored = stores.publish_and_read(
        tuned, f"{resolve_output_folder(spark, output_dir)}/tuned_features"
    )
    return stored.selectExpr(
        "game_id",
        "league_id",
        "game_date",
        "home_win",
        "k",
        "home_advantage",
        *both_sides("elo_pre"),
        *(f"double({name}) AS {name}" for name in FEATURES),
    )


def training_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features and label, split chronologically into fit, validation and test sets."""
    return Dataset(spark, data_dir).matrix


def scaled_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert features to z-scores using training period statistics, and save the fitted scaler."""
    matrix = Dataset(spark, data_dir).matrix
    scaler = fit_scaler(matrix.filter(IS_TRAINING))
    stores.write_table(
        scaler_to_df(spark, scaler),
        f"{resolve_output_folder(spark, output_dir)}/scaler",
    )
    return apply_scaler(matrix, scaler).select("game_id", "split", *FEATURES)
