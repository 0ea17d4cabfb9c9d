"""Individual pipeline steps as standalone jobs, for tracing a value back to its source plays."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession

from chalkline.functions import display, odds, plays, values
from chalkline.functions.values import aliased_columns
from chalkline.models import network, scaler
from chalkline.models.training import Trial, train_networks
from chalkline.operators import (
    elo,
    features,
    fixtures,
    form,
    games,
    metrics,
    predictions,
    serving,
    sides,
    splits,
)
from chalkline.operators.splits import IS_TRAINING
from chalkline.operators.timelines import apply_team_history_transforms
from chalkline.plans.dataset import Dataset
from chalkline.plans.ingestion import MODEL_SEASONS, export_plays
from chalkline.runtime import checkpoint, resolve_output_folder
from chalkline.schemas import (
    EWMA_FORM,
    FEATURES,
    GAME_ORDER,
    GAME_RESULTS,
    MEASURES,
    PLAY_KEY,
    PREDICTIONS,
    ROLLING_FORM,
    SIDES,
    TEAM_KEY,
    both_sides,
)
from chalkline.sources import stores, tables


def load_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the plays for the seasons used to build the weekly model."""
    return tables.load_seasons(spark, data_dir, MODEL_SEASONS)


def season_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per season before any filtering."""
    return games.season_counts(Dataset(spark, data_dir).plays)


def write_plays_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the plays for all seasons to CSV and read them back."""
    path = f"{resolve_output_folder(spark, output_dir)}/all_plays_csv"
    export_plays(Dataset(spark, data_dir).plays, path)
    return stores.read_plays_csv(spark, path)


def feature_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the feature table as CSV, for tools that cannot read Parquet, and read it back."""
    path = f"{resolve_output_folder(spark, output_dir)}/features_csv"
    stores.write_features(Dataset(spark, data_dir).features, path, "csv")
    return stores.read_features(spark, path, "csv")


def prediction_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write predictions computed directly from the plays and read them back."""
    path = f"{resolve_output_folder(spark, output_dir)}/predictions"
    stores.write_predictions(
        Dataset(spark, data_dir).predictions.select(*PREDICTIONS), path
    )
    return stores.read_predictions(spark, path)


def model_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the current saved model to a folder, reload it and score every game."""
    data = Dataset(spark, data_dir)
    path = f"{resolve_output_folder(spark, output_dir)}/model"
    network.save_network(spark, data.network, path)
    win_prob = network.dense_forward(network.load_network(spark, path))
    return features.feature_matrix(data.features).select(
        "game_id", *aliased_columns(home_win_prob=win_prob)
    )


def team_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dimension table that maps the feed's team names to the codes used in plays."""
    return Dataset(spark, data_dir).teams


def regular_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regular-season plays used to build features."""
    return games.regular_season(Dataset(spark, data_dir).plays).select(
        *PLAY_KEY, "season"
    )


def offensive_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regular-season plays that have a team in possession."""
    offense_df = games.offensive_plays(
        games.regular_season(Dataset(spark, data_dir).plays)
    )
    return offense_df.select(*PLAY_KEY, "team")


def is_play(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the rows that count as a play."""
    flag = plays.is_play("play_type")
    return Dataset(spark, data_dir).plays.select(
        *PLAY_KEY, *aliased_columns(is_play=flag)
    )


def is_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the rows that count as a turnover."""
    flag = plays.is_turnover("interception", "fumble_lost")
    return Dataset(spark, data_dir).plays.select(
        *PLAY_KEY, *aliased_columns(is_turnover=flag)
    )


def is_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the rows that count as a success."""
    flag = plays.is_success("epa")
    return Dataset(spark, data_dir).plays.select(
        *PLAY_KEY, *aliased_columns(is_success=flag)
    )


def build_game_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the home margin and win label for each game."""
    return Dataset(spark, data_dir).games.select("game_id", "home_margin", "home_win")


def compute_side_stats(
    spark: SparkSession, data_dir: str, side: str = "home"
) -> DataFrame:
    """Compute per-game statistics for the given side."""
    data = Dataset(spark, data_dir)
    return games.side_stats(games.team_game_stats(data.plays), data.games, side)


def prefix_columns(spark: SparkSession, data_dir: str, side: str = "away") -> DataFrame:
    """Return one side's statistics with the column prefix used in the feature table."""
    return sides.prefix_columns(
        compute_side_stats(spark, data_dir, side), side, MEASURES
    ).drop("team")


def assemble_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build box scores by joining game results with team statistics."""
    box_scores_df = checkpoint(Dataset(spark, data_dir).box_scores)
    stats_df = sides.stack_sides(
        box_scores_df, ["game_id"], ["team", *MEASURES]
    ).filter("plays IS NOT NULL")
    return games.assemble_games(
        box_scores_df.select(*GAME_RESULTS), stats_df.drop("side")
    )


def stack_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each game into two team rows, the input to all form features."""
    return form.team_games(Dataset(spark, data_dir).box_scores)


def lagged_rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return team rows with rolling means over the previous three games."""
    return apply_team_history_transforms(
        stack_sides(spark, data_dir), form.lagged_rolling_mean
    )


def lagged_ewma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return team rows with exponentially weighted moving averages (EWMA) of all earlier games."""
    return apply_team_history_transforms(stack_sides(spark, data_dir), form.lagged_ewma)


def compute_rest_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return team rows with the number of days since the previous game."""
    schedule_df = stack_sides(spark, data_dir).drop(*form.FORM_METRICS.values())
    return apply_team_history_transforms(schedule_df, form.rest_days)


def attach_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join both sides' three-game rolling means to the game results."""
    box_scores_df = checkpoint(Dataset(spark, data_dir).box_scores)
    team_games_df = apply_team_history_transforms(
        form.team_games(box_scores_df), form.lagged_rolling_mean
    )
    return sides.join_sides(
        box_scores_df.select(*GAME_RESULTS), team_games_df, ROLLING_FORM
    )


def attach_ewma_rest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join both sides' EWMA features and rest days to the game results."""
    box_scores_df = checkpoint(Dataset(spark, data_dir).box_scores)
    team_games_df = apply_team_history_transforms(
        form.team_games(box_scores_df), form.rest_days, form.lagged_ewma
    )
    return sides.join_sides(
        box_scores_df.select(*GAME_RESULTS), team_games_df, [*EWMA_FORM, "days_rest"]
    )


def attach_elo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return game results with both sides' pre-game Elo ratings."""
    return elo_ratings(spark, data_dir).drop("home_expected", "home_gain")


def elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game result with both Elo ratings, the expected score and the rating change."""
    return elo.elo_ratings(Dataset(spark, data_dir).games)


def game_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the per-game feature table without writing it."""
    return Dataset(spark, data_dir).features


def compute_rolling_diffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both sides' three-game rolling means and their differences."""
    return features.rolling_diffs(
        _pair_by_game(lagged_rolling_mean(spark, data_dir), ROLLING_FORM)
    )


def compute_ewma_diffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both sides' EWMA features and their differences."""
    return features.ewma_diffs(_pair_by_game(lagged_ewma(spark, data_dir), EWMA_FORM))


def rest_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both sides' rest days and their difference."""
    return features.rest_diff(
        _pair_by_game(compute_rest_days(spark, data_dir), ["days_rest"])
    )


def elo_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both sides' pre-game Elo ratings and their difference."""
    return features.elo_diff(
        elo_ratings(spark, data_dir).select("game_id", *both_sides("elo_pre"))
    )


def build_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features in model order, with missing values filled, and the label."""
    matrix_df = features.feature_matrix(Dataset(spark, data_dir).features)
    return matrix_df.select("game_id", *FEATURES, "home_win")


def chronological_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the games in chronological order."""
    return splits.chronological_index(
        Dataset(spark, data_dir).games.select(*GAME_ORDER)
    )


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split games chronologically into training and test sets, with no validation set."""
    return splits.time_split(
        Dataset(spark, data_dir).games.select(*GAME_ORDER), validation=0
    )


def validation_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the training games into fit and validation sets."""
    return splits.time_split(Dataset(spark, data_dir).games.select(*GAME_ORDER)).filter(
        IS_TRAINING
    )


def fit_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's mean and standard deviation over the training games."""
    training_df = Dataset(spark, data_dir).matrix.filter(IS_TRAINING)
    return scaler.scaler_to_df(spark, scaler.fit_scaler(training_df))


def apply_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the upcoming games' features with the saved network's scaler."""
    data = Dataset(spark, data_dir)
    return scaler.apply_scaler(data.matchups, data.network.scaler).select(
        "event_id", *FEATURES
    )


def train_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the win classifier and return its fit and validation loss and AUC per epoch."""
    matrix_df = Dataset(spark, data_dir).matrix
    return train_networks(
        matrix_df, {"win": Trial(scaler.fit_scaler(matrix_df.filter(IS_TRAINING)))}
    )[1]


def dense_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each past game's features with the saved network's home win probability."""
    win_prob = network.dense_forward(Dataset(spark, data_dir).network)
    return build_feature_matrix(spark, data_dir).withColumn("home_win_prob", win_prob)


def predict_win_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict both sides' win probabilities for each upcoming game."""
    return Dataset(spark, data_dir).predictions.select(
        "event_id", *both_sides("win_prob")
    )


def log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved model's log loss per league."""
    return _compute_league_metrics(Dataset(spark, data_dir)).select(
        "league_id", "games", "log_loss"
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved model's ROC AUC per league, using 200 thresholds."""
    return _compute_league_metrics(Dataset(spark, data_dir)).select(
        "league_id", "games", "auc"
    )


def predicted_winner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted winner of each upcoming game."""
    winners_df = predictions.with_predicted_winner(Dataset(spark, data_dir).predictions)
    return winners_df.select("event_id", "predicted_winner")


def summarize_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the teams, probabilities and edges for each upcoming game."""
    return predictions.prediction_summary(Dataset(spark, data_dir).predictions)


def build_team_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's home and away games with its pre-game features."""
    return serving.team_history(Dataset(spark, data_dir).features)


def last_n_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's last three games, which are used to build its serving profile."""
    return serving.last_n_games(
        stack_sides(spark, data_dir).select(*TEAM_KEY, *GAME_ORDER)
    )


def recent_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each team's pre-game form features over its last three games."""
    recent_games_df = serving.last_n_games(Dataset(spark, data_dir).history)
    return recent_games_df.groupBy(*TEAM_KEY).agg(
        *serving.recent_means(serving.PROFILE_FORMS)
    )


def latest_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's Elo rating and rest days before its latest game."""
    agg_exprs = serving.latest_values({"elo": "elo_pre", "days_rest": "days_rest"})
    return (
        serving.last_n_games(Dataset(spark, data_dir).history)
        .groupBy(*TEAM_KEY)
        .agg(*agg_exprs)
    )


def default_if_falsy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's rest days per game, before and after applying the serving default."""
    rest_or_default = values.default_if_falsy("days_rest", form.DEFAULT_REST_DAYS)
    return compute_rest_days(spark, data_dir).select(
        "game_id", "side", "days_rest", *aliased_columns(served_rest=rest_or_default)
    )


def flatten_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archived odds snapshot with its first bookmaker's home and away prices."""
    return fixtures.flatten_odds(Dataset(spark, data_dir).snapshots)


def map_team_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the team names and their codes for each archived event."""
    return Dataset(spark, data_dir).events.select(
        "event_id", *both_sides("team", "team_abbr")
    )


def outcome_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract both sides' prices per snapshot, bookmaker and market, including invalid prices."""
    markets_df = (
        Dataset(spark, data_dir)
        .snapshots.selectExpr("*", "inline(bookmakers)")
        .selectExpr("*", "inline(markets)")
    )
    price_cols = {
        f"{side}_price": odds.outcome_price("outcomes", f"{side}_team")
        for side in SIDES
    }
    return markets_df.select(
        "snapshot_id", "bookmaker", "market", *aliased_columns(**price_cols)
    )


def implied_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return archived decimal odds with their implied probabilities."""
    odds_df = flatten_odds(spark, data_dir)
    return _select_with_converted(
        odds_df, "snapshot_id", "decimal_odds", "implied_prob", odds.implied_probability
    )


def us_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return archived decimal odds with the equivalent US (moneyline) odds."""
    return _select_with_converted(
        flatten_odds(spark, data_dir),
        "snapshot_id",
        "decimal_odds",
        "us_odds",
        odds.us_odds,
    )


def betting_edge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each upcoming game's edges with the predicted and implied probabilities."""
    predictions_df = Dataset(spark, data_dir).predictions
    return predictions_df.select(
        "event_id", *both_sides("win_prob", "implied_prob", "edge")
    )


def edge_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each upcoming game's edges with the display classes used to colour them."""
    return _select_with_converted(
        betting_edge(spark, data_dir),
        "event_id",
        "edge",
        "edge_class",
        display.edge_class,
    )


def to_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecasters' raw probability strings with the percentages the report would parse."""
    percent_cols = aliased_columns(percent=display.to_percent("stated_prob"))
    return (
        Dataset(spark, data_dir)
        .table("forecasts")
        .select("forecast_id", "stated_prob", *percent_cols)
    )


def format_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return archived implied probabilities with their formatted percentage strings."""
    return _select_with_converted(
        implied_probability(spark, data_dir),
        "snapshot_id",
        "implied_prob",
        "percent",
        lambda prob_col: display.format_percent(display.to_percent(prob_col)),
    )


def _pair_by_game(team_games_df: DataFrame, columns: Iterable[str]) -> DataFrame:
    return sides.pivot_sides(team_games_df, ["game_id"], columns)


def _compute_league_metrics(data: Dataset) -> DataFrame:
    matrix_df = features.feature_matrix(data.features)
    scored_df = predictions.win_probabilities(
        matrix_df, network.dense_forward(data.network)
    )
    return metrics.classification_metrics(scored_df, ["league_id"])


def _select_with_converted(
    rows: DataFrame,
    key: str,
    source: str,
    target: str,
    convert: Callable[[str], Column],
) -> DataFrame:
    converted_cols = {f"{side}_{target}": convert(f"{side}_{source}") for side in SIDES}
    return rows.select(key, *both_sides(source), *aliased_columns(**converted_cols))
