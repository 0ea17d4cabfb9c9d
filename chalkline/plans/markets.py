"""Jobs for odds archive analysis, betting backtests and external forecast evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chalkline.models import isotonic
from chalkline.models.network import dense_forward
from chalkline.operators import betting, elo, features, fixtures, forecasts, market
from chalkline.plans.dataset import Dataset


def flatten_odds_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten archived snapshots, with team codes, prices, implied probabilities and US odds."""
    data = Dataset(spark, data_dir)
    return fixtures.flatten_archive(data.snapshots, data.teams)


def link_events_to_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each archived event to its played game, so prices and forecasts can be settled."""
    return Dataset(spark, data_dir).links


def bookmaker_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bookmaker's two-sided quotes, with margin and no-vig probability."""
    return market.bookmaker_quotes(Dataset(spark, data_dir).snapshots)


def best_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each side's best price per snapshot and flag arbitrage opportunities."""
    return market.best_prices(Dataset(spark, data_dir).snapshots)


def bookmaker_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each bookmaker's margin by month."""
    return market.bookmaker_margins(Dataset(spark, data_dir).snapshots)


def market_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each event's opening and closing market probability and pre-game line movement."""
    return market.market_lines(Dataset(spark, data_dir).snapshots)


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse consecutive snapshots of unchanged bookmaker prices into validity intervals."""
    return market.price_history(Dataset(spark, data_dir).snapshots)


def edge_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest one-unit bets on the saved model's positive edges at the last pre-game price."""
    data = Dataset(spark, data_dir)
    return betting.edge_backtest(_scored_links(data), data.snapshots)


def backtest_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the backtest's cumulative profit, return and drawdown by date."""
    return betting.drawdown(edge_backtest(spark, data_dir))


def returns_by_edge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute backtest returns per minimum edge threshold, to separate real edges from noise."""
    return betting.returns_by_edge(edge_backtest(spark, data_dir))


def closing_line_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure whether lines move towards the saved model's predictions from open to close."""
    data = Dataset(spark, data_dir)
    return betting.closing_line_value(
        _scored_links(data), market.market_lines(data.snapshots)
    )


def model_versus_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the saved model with the Elo baseline and the closing line on the same games."""
    data = Dataset(spark, data_dir)
    return betting.model_versus_market(
        _scored_links(data), market.market_lines(data.snapshots)
    )


def forecast_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each external forecast with the odds as of its issue time."""
    data = Dataset(spark, data_dir)
    return forecasts.forecast_edges(data.table("forecasts"), data.snapshots)


def forecast_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each forecaster's latest pre-game probabilities against game results."""
    return forecasts.evaluate_forecasters(_settled_forecasts(Dataset(spark, data_dir)))


def recalibrate_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an isotonic calibration from each forecaster's probabilities to observed win rates."""
    return isotonic.recalibrate(
        _settled_forecasts(Dataset(spark, data_dir)), ["forecaster"]
    )


def _scored_links(data: Dataset) -> DataFrame:
    prediction_columns = {
        "home_win_prob": dense_forward(data.network),
        "home_expected": elo.STANDARD_ELO.home_expected(),
    }
    games = features.feature_matrix(data.features).withColumns(prediction_columns)
    return fixtures.link_events(data.events, games, *prediction_columns)


def _settled_forecasts(data: Dataset) -> DataFrame:
    return forecasts.settled_forecasts(data.table("forecasts"), data.links)
