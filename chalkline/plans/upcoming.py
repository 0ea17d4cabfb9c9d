"""Jobs that score upcoming games with a saved model and publish the results."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from chalkline.functions.values import aliased_columns
from chalkline.models import attribution, diagnostics
from chalkline.models.network import Network, dense_forward, iter_networks, load_network
from chalkline.operators import (
    backfill,
    features,
    league,
    neighbours,
    predictions,
    projection,
    serving,
    stakes,
)
from chalkline.operators.sides import pivot_sides
from chalkline.plans.dataset import Dataset
from chalkline.plans.history import build_game_features
from chalkline.runtime import checkpoint, resolve_output_folder
from chalkline.schemas import (
    FEATURES,
    MEASURES,
    PREDICTIONS,
    PREGAME,
    TEAM_KEY,
    both_sides,
)
from chalkline.sources import odds_feed, site, stores
from chalkline.sources.archive import RunArchive


def team_serving_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the form features, Elo rating and rest days used to score each team's next game."""
    history_df = checkpoint(
        Dataset(spark, data_dir).history.select(*serving.PROFILE_INPUTS)
    )
    game_counts_df = history_df.groupBy(*TEAM_KEY).agg(
        *aliased_columns(games="count(*)")
    )
    profiles_df = game_counts_df.join(
        serving.serving_profiles(history_df), list(TEAM_KEY)
    )
    return profiles_df.select(*TEAM_KEY, "games", "last_game_id", *serving.PROFILE)


def matchup_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features for each upcoming game, flagging sides that fall back on defaults."""
    matchups_df = Dataset(spark, data_dir).matchups
    return matchups_df.select(
        "event_id", "league_id", *both_sides("has_history"), *FEATURES
    )


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each archived event's features from earlier games only, for leakage-free backtests."""
    data = Dataset(spark, data_dir)
    return serving.point_in_time_features(data.events, data.history)


def predict_matchups(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score upcoming games with the saved model, and write probabilities and edges as CSV.

    History is read from the output folder's feature table, which is built first if it is missing.
    If ``promote_model`` has published a model to that folder, it overrides the saved model.
    """
    data = Dataset(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    if not stores.is_published(spark, f"{folder}/features"):
        build_game_features(spark, data_dir, folder)
    model_path = f"{folder}/serving_model"
    network = (
        load_network(spark, model_path)
        if stores.is_published(spark, model_path)
        else data.network
    )
    predictions_df = predict_from_store(data.fixtures, f"{folder}/features", network)
    stores.write_predictions(
        predictions_df.select(*PREDICTIONS), f"{folder}/predictions"
    )
    return stores.read_predictions(spark, f"{folder}/predictions")


def predict_from_store(
    fixtures_df: DataFrame, features_path: str, network: Network
) -> DataFrame:
    """Compute features, probabilities and edges from a stored feature table.

    Raises an error if there are no fixtures.
    """
    upcoming_df = odds_feed.require_events(checkpoint(fixtures_df))
    history_df = serving.team_history(
        stores.read_features(fixtures_df.sparkSession, features_path)
    )
    profiles_df = serving.serving_profiles(history_df)
    return predictions.predict_matchups(
        upcoming_df, profiles_df, dense_forward(network)
    )


def edge_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish predictions as US odds, percentages and colour-coded edges, with a page per league.

    Predictions are read from the output folder, and are generated first if they are missing.
    """
    folder = resolve_output_folder(spark, output_dir)
    if not stores.is_published(spark, f"{folder}/predictions"):
        predict_matchups(spark, data_dir, folder)
    return publish_report(spark, folder)


def publish_report(spark: SparkSession, folder: str, label: str = "run") -> DataFrame:
    """Generate the site from the folder's predictions and return the report table."""
    predictions_df = stores.read_predictions(spark, f"{folder}/predictions")
    report_df = predictions.edge_report(predictions_df, "commence_time")
    site.write_site(report_df, f"{folder}/site", label)
    return report_df.drop("commence_time")


def predicted_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each upcoming game's predicted winner, with confidence, probabilities and edges."""
    summary_df = predictions.prediction_summary(Dataset(spark, data_dir).predictions)
    return predictions.with_predicted_winner(summary_df)


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each upcoming game's probability into exact contributions of its seven features."""
    data = Dataset(spark, data_dir)
    return attribution.explain(data.matchups, data.network, "event_id")


def project_standings(
    spark: SparkSession, data_dir: str, trials: int = projection.TRIALS
) -> DataFrame:
    """Project each team's wins, rank and first-place probability after the upcoming games."""
    return projection.project_standings(
        *_load_current_seasons(spark, data_dir), trials
    ).select(
        *TEAM_KEY,
        "season",
        "wins",
        "remaining",
        "expected_wins",
        "mean_place",
        "first_prob",
    )


def compute_game_leverage(
    spark: SparkSession, data_dir: str, trials: int = projection.TRIALS
) -> DataFrame:
    """Compute how much each upcoming game's result changes both teams' first-place probability."""
    standings_df, remaining_games_df = _load_current_seasons(spark, data_dir)
    return stakes.game_stakes(standings_df, checkpoint(remaining_games_df), trials)


def _load_current_seasons(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return each league's latest standings and its remaining games with win probabilities."""
    data = Dataset(spark, data_dir)
    data.box_scores = checkpoint(data.box_scores)
    standings_df = checkpoint(
        projection.latest_standings(league.league_standings(data.box_scores))
    )
    return standings_df, projection.remaining_games(data.predictions, standings_df)


def backfill_weekly_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    since: date | None = None,
    until: date | None = None,
) -> DataFrame:
    """Backfill the archive with point-in-time predictions for each Wednesday run.

    Each run uses the plays, revisions and odds that had arrived by noon UTC that day. If ``since``
    or ``until`` is set, only the runs in that period are recomputed. Returns the full archive.
    """
    data = Dataset(spark, data_dir)
    runs = backfill.runs_between(since, until)
    input_dfs = data.plays, data.table("play_revisions"), data.snapshots, data.teams
    path = f"{resolve_output_folder(spark, output_dir)}/prediction_archive"
    archive = RunArchive(spark, path, backfill.ARCHIVE_SCHEMA)
    archive.replace(
        backfill.backfill_predictions(*input_dfs, dense_forward(data.network), runs),
        runs,
    )
    return archive.read()


def compute_ensemble_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each upcoming game with an ensemble of all saved models, and measure disagreement."""
    data = Dataset(spark, data_dir)
    return diagnostics.ensemble_scores(
        data.matchups, iter_networks(data.table("saved_models"))
    )


def find_similar_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each upcoming game's ten nearest past games in feature space, with their outcomes."""
    data = Dataset(spark, data_dir)
    history_df = checkpoint(data.history.drop(*MEASURES))
    upcoming_df = serving.matchup_features(
        data.fixtures, serving.serving_profiles(history_df)
    )
    past_games_df = features.with_differences(
        pivot_sides(history_df, ["game_id", "home_win"], PREGAME)
    )
    scaler = data.network.scaler
    return neighbours.similar_games(
        upcoming_df,
        features.feature_matrix(past_games_df),
        scaler.features,
        scaler.scales,
    )
