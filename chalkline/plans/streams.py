"""Streaming jobs that run until all available files in the input tables have been processed.

When rerun with the same ``output_dir``, each job resumes and reads only new files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from chalkline.functions.values import aliased_columns
from chalkline.models.network import dense_forward
from chalkline.plans.dataset import Dataset
from chalkline.runtime import resolve_output_folder
from chalkline.streaming import learning, odds, plays
from chalkline.streaming.job import StreamJob, stream_table


def stream_play_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest incoming plays exactly once and return a per-game summary of the output table."""
    ingested_df = _run_until_caught_up(
        plays.play_ingest, output_dir, stream_table(spark, data_dir, "plays")
    )
    return ingested_df.groupBy("game_id", "league_id").agg(
        *aliased_columns(
            landed_rows="count(*)",
            yards="nvl(sum(nanvl(yards_gained, 0)), 0)",
            first_published="min(published_at)",
            last_published="max(published_at)",
        )
    )


def stream_team_game_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each team's per-game statistics as plays arrive."""
    return _run_until_caught_up(
        plays.team_game_stats, output_dir, stream_table(spark, data_dir, "plays")
    )


def stream_team_form(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each team's form features for its next game, accounting for late-arriving games."""
    return _run_until_caught_up(
        plays.team_form, output_dir, stream_table(spark, data_dir, "plays")
    )


def stream_elo_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update Elo ratings, correcting them when a game arrives late."""
    return _run_until_caught_up(
        plays.elo_ratings, output_dir, stream_table(spark, data_dir, "plays")
    )


def stream_model_updates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed_ended: bool = False,
) -> DataFrame:
    """Incrementally train the saved network as games finish, scoring each before training on it.

    Set ``feed_ended`` once no more plays will arrive to flush games that may still be in progress.
    """
    plays_stream = stream_table(spark, data_dir, "plays")
    network = Dataset(spark, data_dir).network
    return _run_until_caught_up(
        learning.model_updates, output_dir, plays_stream, network, feed_ended
    )


def stream_latest_odds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a table of the latest valid prices per event and bookmaker."""
    return _run_until_caught_up(
        odds.latest_odds, output_dir, stream_table(spark, data_dir, "odds_events")
    )


def stream_price_moves(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain alerts for large price moves between a bookmaker's consecutive quotes."""
    return _run_until_caught_up(
        odds.price_moves, output_dir, stream_table(spark, data_dir, "odds_events")
    )


def stream_odds_activity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor the odds feed's daily volume and gaps per league."""
    return _run_until_caught_up(
        odds.odds_activity, output_dir, stream_table(spark, data_dir, "odds_events")
    )


def stream_live_edges(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each odds response as it arrives, and log probabilities and edges."""
    data = Dataset(spark, data_dir)
    responses_stream = stream_table(spark, data_dir, "odds_responses")
    win_prob = dense_forward(data.network)
    return _run_until_caught_up(
        odds.live_edges,
        output_dir,
        responses_stream,
        data.teams,
        data.profiles,
        win_prob,
    )


def stream_forecast_offers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join incoming forecasts with the next day's prices and filter to positive edges."""
    streams = (
        stream_table(spark, data_dir, name) for name in ("forecasts", "odds_events")
    )
    return _run_until_caught_up(odds.forecast_offers, output_dir, *streams)


def _run_until_caught_up(
    job: Callable[..., StreamJob],
    output_dir: str | None,
    stream: DataFrame,
    *job_args: object,
) -> DataFrame:
    folder = f"{resolve_output_folder(stream.sparkSession, output_dir)}/streams/{job.__name__}"
    return job(stream, *job_args, folder).catch_up()
