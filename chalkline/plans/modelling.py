"""Training jobs for the win network and challenger models. Test games never affect training."""

from __future__ import annotations

import logging
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.functions.scoring import sigmoid
from chalkline.functions.values import aliased_columns
from chalkline.models import linear, logistic, trees
from chalkline.models.network import (
    dense_forward,
    dense_forward_by,
    load_network,
    get_network,
    save_network,
)
from chalkline.models.release import ServingModel, evaluate_challengers
from chalkline.models.scaler import apply_scaler, fit_scaler, scaler_to_df
from chalkline.models.training import EPOCHS, Trial, train_networks
from chalkline.operators import league, market, splits
from chalkline.operators.features import features_from_box_scores, game_features
from chalkline.operators.fixtures import link_events
from chalkline.operators.games import (
    OFFENSE_SUM_EXPRS,
    finalize_box_scores,
    game_totals,
    finalize_game_results,
)
from chalkline.operators.metrics import classification_metrics
from chalkline.operators.sides import join_sides
from chalkline.operators.splits import IS_FIT, IS_TEST, IS_TRAINING, IS_VALIDATION
from chalkline.plans.dataset import Dataset
from chalkline.runtime import checkpoint, resolve_output_folder
from chalkline.sources import stores
from chalkline.sources.folders import VersionedFolder, make_run_label
from chalkline.sources.tables import compute_files_checksum

logger = logging.getLogger(__name__)

HIDDEN_SIZE_GRID = ((16, 8), (32, 16), (64, 32))

_SCORED_COLUMNS = ("game_id", "split", "home_win", "home_win_prob")


def train_win_model(plays: DataFrame, folder: str, label: str = "run") -> DataFrame:
    """Train and save the network with its features, learning curve and metrics, and score games."""
    spark = plays.sparkSession
    stores.write_features(game_features(plays), f"{folder}/features", label=label)
    matrix = splits.training_matrix(stores.read_features(spark, f"{folder}/features"))
    networks, history = train_networks(
        matrix, {"win": Trial(fit_scaler(matrix.filter(IS_TRAINING)))}
    )
    stores.write_table(history, f"{folder}/learning_curve", "csv", label)
    save_network(spark, networks["win"], f"{folder}/model", label)
    scored = matrix.withColumn(
        "home_win_prob", dense_forward(load_network(spark, f"{folder}/model"))
    )
    _write_metrics_report(
        classification_metrics(scored, ["split"]), f"{folder}/metrics", label
    )
    return scored.select(*_SCORED_COLUMNS)


def build_win_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train, evaluate and save the home-win network from raw plays, and score every game."""
    return train_win_model(
        Dataset(spark, data_dir).plays, resolve_output_folder(spark, output_dir)
    )


def promote_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Promote the best saved challenger if it clearly beats the current model on the test set.

    The winner, or else the current model, is published at ``serving_model`` together with the
    decision, which is returned. ``ServingModel.restore`` rolls back to the previous model. A rerun
    with unchanged plays and models is a no-op, so it does not undo a rollback.
    """
    data = Dataset(spark, data_dir)
    serving = ServingModel(
        spark, f"{resolve_output_folder(spark, output_dir)}/serving_model"
    )
    input_paths = (f"{data_dir}/{table}.parquet" for table in ("plays", "saved_models"))
    label = make_run_label(
        "decision", *(compute_files_checksum(spark, path) for path in input_paths)
    )
    if serving.decision(label) is None:
        models = data.table("saved_models")
        decision = evaluate_challengers(data.matrix.filter(IS_TEST), models)
        winner = decision.filter("serving").first().model_name
        logger.info("%s: the model %s serves", label, winner)
        if not serving.history():
            serving.release(data.network, "incumbent")
        serving.release(get_network(models, winner), label, decision)
    return serving.decision(label)


def network_search(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Grid search hidden layer sizes, and save the network with the lowest validation loss."""
    matrix = Dataset(spark, data_dir).matrix
    scaler = fit_scaler(matrix.filter(IS_TRAINING))
    trials = {
        f"{hidden1}-{hidden2}": Trial(scaler, (hidden1, hidden2))
        for hidden1, hidden2 in HIDDEN_SIZE_GRID
    }
    networks, history = train_networks(matrix, trials)
    losses = dict(
        history.filter(f"pass_no = {EPOCHS}")
        .select("model", "validation_loss")
        .collect()
    )
    best = min(trials, key=losses.get)
    save_network(
        spark,
        networks[best],
        f"{resolve_output_folder(spark, output_dir)}/searched_model",
    )

    trial_results = [
        F.struct(
            *aliased_columns(
                hidden=F.lit(name),
                validation_loss=F.lit(loss),
                chosen=F.lit(name == best),
            )
        )
        for name, loss in losses.items()
    ]
    return (
        matrix.filter(IS_VALIDATION)
        .select("*", F.inline(F.array(*trial_results)))
        .withColumn("home_win_prob", dense_forward_by("hidden", networks))
        .select(
            "hidden",
            "game_id",
            "home_win",
            "home_win_prob",
            "validation_loss",
            "chosen",
        )
    )


def walk_forward_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each season with a scaler and network fitted on prior seasons only."""
    matrix = Dataset(spark, data_dir).matrix
    folder = resolve_output_folder(spark, output_dir)
    season_counts = sorted(matrix.groupBy("season").count().collect())
    trials = {}
    train_size = F.expr("bigint(NULL)")
    cumulative_games = 0
    for (_, game_count), (season, _) in pairwise(season_counts):
        train_filter = f"season < {season}"
        cumulative_games = cumulative_games + game_count
        trials[str(season)] = Trial(
            fit_scaler(matrix.filter(train_filter)),
            fit=train_filter,
            validation="false",
        )
        train_size = F.when(F.col("season") == season, cumulative_games).otherwise(
            train_size
        )
    networks = train_networks(matrix, trials)[0] if trials else {}

    home_win_prob = dense_forward_by(F.expr("string(season)"), networks)
    scored = matrix.filter(train_size.isNotNull()).select(
        "game_id",
        "season",
        *aliased_columns(
            trained_on=train_size, home_win="home_win", home_win_prob=home_win_prob
        ),
    )
    _write_metrics_report(
        classification_metrics(scored, ["season"]), f"{folder}/season_metrics"
    )
    return scored


def logistic_baseline(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a logistic regression win model as the baseline for the network."""
    folder = resolve_output_folder(spark, output_dir)
    scaled = _standardise_features(Dataset(spark, data_dir).matrix)
    model = logistic.fit_logistic(scaled.filter(IS_TRAINING))
    stores.write_table(model.table(spark), f"{folder}/logistic_weights")
    scored = scaled.withColumn("home_win_prob", sigmoid(model.score()))
    _write_metrics_report(
        classification_metrics(scored, ["split"]), f"{folder}/logistic_metrics"
    )
    return scored.select(*_SCORED_COLUMNS)


def per_league_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train one logistic win model per league, each with its own weights and home advantage."""
    scaled = _standardise_features(Dataset(spark, data_dir).matrix)
    fitted = logistic.fit_league_models(scaled.filter(IS_TRAINING))
    models = stores.publish_and_read(
        fitted, f"{resolve_output_folder(spark, output_dir)}/league_weights"
    )
    scored = logistic.score_league_models(scaled, models)
    return scored.select("game_id", "league_id", "split", "home_win", "home_win_prob")


def boosted_trees_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a boosted trees challenger on the same features and split as the network."""
    matrix = Dataset(spark, data_dir).matrix
    folder = resolve_output_folder(spark, output_dir)
    model = trees.fit_boosted_trees(matrix.filter(IS_FIT))
    with VersionedFolder(spark, f"{folder}/trees").publish() as path:
        model.save(path)
    scored = trees.score_pipeline(model, matrix)
    _write_metrics_report(
        classification_metrics(scored, ["split"]), f"{folder}/tree_metrics"
    )
    return scored.select(*_SCORED_COLUMNS)


def market_informed_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a logistic win model that also uses both teams' defensive form and the closing line."""
    data = Dataset(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    totals = checkpoint(
        game_totals(data.plays, OFFENSE_SUM_EXPRS | league.DEFENSE_SUM_EXPRS)
    )
    matrix = splits.training_matrix(
        features_from_box_scores(finalize_box_scores(totals))
    )
    links = link_events(data.events, finalize_game_results(totals))
    closing_lines = market.closing_lines(links, market.market_lines(data.snapshots))
    with_defense_form = join_sides(
        matrix, league.team_defense_form(totals), league.DEFENSE_FORM
    )
    enriched = checkpoint(with_defense_form.join(closing_lines, "game_id", "left"))
    games, feature_columns = linear.with_market_inputs(enriched, league.DEFENSE_FORM)
    scaler = fit_scaler(games.filter(IS_TRAINING), feature_columns)
    scaled = apply_scaler(games, scaler)
    model = logistic.fit_logistic(scaled.filter(IS_TRAINING), feature_columns)
    stores.write_table(scaler_to_df(spark, scaler), f"{folder}/market_scaler")
    stores.write_table(model.table(spark), f"{folder}/market_weights")
    scored = scaled.withColumn("home_win_prob", sigmoid(model.score()))
    _write_metrics_report(
        classification_metrics(scored, ["split"]), f"{folder}/market_metrics"
    )
    return scored.select("game_id", "split", "home_win", "market_prob", "home_win_prob")


def margin_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a linear regression model to predict the home team's winning margin."""
    folder = resolve_output_folder(spark, output_dir)
    scaled = _standardise_features(
        splits.training_matrix(Dataset(spark, data_dir).features, "home_margin")
    )
    model = linear.fit_margin(scaled.filter(IS_TRAINING))
    stores.write_table(model.table(spark), f"{folder}/margin_weights")
    predictions = scaled.select(
        "game_id",
        "split",
        "home_margin",
        *aliased_columns(predicted_margin=model.score()),
    )
    metric_exprs = aliased_columns(
        games="count(home_margin)",
        mean_abs_error="avg(abs(home_margin - predicted_margin))",
    )
    _write_metrics_report(
        predictions.filter(IS_TEST).agg(*metric_exprs), f"{folder}/margin_metrics"
    )
    return predictions


def _standardise_features(matrix: DataFrame) -> DataFrame:
    return apply_scaler(matrix, fit_scaler(matrix.filter(IS_TRAINING)))


def _write_metrics_report(metrics: DataFrame, path: str, label: str = "run") -> None:
    """Write a small metrics DataFrame as CSV and log its rows."""
    stores.write_table(metrics, path, "csv", label)
    if logger.isEnabledFor(logging.INFO):
        stored = stores.read_stored(
            metrics.sparkSession, path, dict(metrics.dtypes), "csv"
        )
        for row in stored.collect():
            logger.info("%s: %s", path, row.asDict())
