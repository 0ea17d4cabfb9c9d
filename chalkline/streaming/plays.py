"""Streaming play jobs. Spark state aggregates plays per game; later steps use game-level rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chalkline import schemas
from chalkline.operators import form, games
from chalkline.operators.play_copies import deduplicate_plays
from chalkline.operators.sides import stack_sides
from chalkline.runtime import checkpoint
from chalkline.schemas import PLAY_KEY, TEAM_KEY
from chalkline.sources.keyed_table import AppendOnlyTable, KeyedTable
from chalkline.streaming.job import StreamJob, materialize_batch, upsert_job
from chalkline.streaming.ledger import FORM, GAME_FACTS, RATINGS, Ledger

_TEAM = {"league_id": "bigint", "team": "string", "games": "bigint"}
TEAM_FORM = (
    _TEAM
    | {"last_game_date": "date"}
    | dict.fromkeys([*schemas.ROLLING_FORM, "ewma_epa_3", "ewma_epa_7"], "double")
)
TEAM_RATINGS = _TEAM | {"last_game_id": "string", "rating": "double"}


def play_ingest(plays: DataFrame, folder: str) -> StreamJob:
    """Ingest each play exactly once, no matter how late its duplicates arrive.

    Batches are deduplicated against the target table, which avoids unbounded streaming state.
    Duplicates share a game date, so the lookup skips files for other dates. Each batch is shuffled
    once, with a partition count based on its size, and sorted by game for better compression.
    """
    target = AppendOnlyTable(plays.sparkSession, f"{folder}/plays", schemas.PLAYS)

    def append_new_plays(batch: DataFrame, label: str) -> None:
        counts_by_date = dict(batch.groupBy("game_date").count().collect())
        row_count = sum(counts_by_date.values())
        if target.labels():
            existing = target.read().filter(
                F.col("game_date").isin(list(counts_by_date))
            )
            existing_keys = existing.selectExpr(*PLAY_KEY, "true AS is_landed")
            deduplicated = deduplicate_plays(
                batch, row_count + existing.count(), existing_keys
            )
            new_plays = deduplicated.filter("is_landed IS NULL").drop("is_landed")
        else:
            new_plays = deduplicate_plays(batch, row_count)
        target.write(new_plays.sortWithinPartitions("game_date", *PLAY_KEY), label)

    return StreamJob(plays, folder, append_new_plays, target.read)


def team_game_stats(plays: DataFrame, folder: str) -> StreamJob:
    """Upsert each team's per-game statistics."""
    return upsert_job(games.team_game_stats(plays), folder, ["game_id", "team"])


def team_form(plays: DataFrame, folder: str) -> StreamJob:
    """Maintain each team's next-game form, recomputing from the earliest changed game."""
    sides = stack_sides(
        games.box_scores(plays), GAME_FACTS, ["team", *form.FORM_METRICS.values()]
    )
    staging_table = AppendOnlyTable(
        plays.sparkSession, f"{folder}/arrivals", dict(sides.dtypes)
    )
    form_table = KeyedTable(plays.sparkSession, f"{folder}/form", TEAM_FORM, TEAM_KEY)
    ledger = Ledger(sides, folder, TEAM_KEY, FORM)

    def update_teams(batch: DataFrame, label: str) -> None:
        ledger.record(materialize_batch(staging_table, batch, label), label)
        form_table.write(
            form.next_game_form(checkpoint(ledger.latest(label)), "games"), label
        )

    return StreamJob(sides, folder, update_teams, form_table.read, "update")


def elo_ratings(plays: DataFrame, folder: str) -> StreamJob:
    """Maintain each team's current Elo rating.

    A league is recomputed only from its earliest changed game, starting from the stored ratings
    before that date. Games that arrive in order therefore never cause older ones to be reprocessed.
    """
    sides = stack_sides(games.game_results(plays), GAME_FACTS, ["team"])
    staging_table = AppendOnlyTable(
        plays.sparkSession, f"{folder}/arrivals", dict(sides.dtypes)
    )
    ratings_table = KeyedTable(
        plays.sparkSession, f"{folder}/ratings", TEAM_RATINGS, TEAM_KEY
    )
    ledger = Ledger(sides, folder, ["league_id"], RATINGS)

    def update_leagues(batch: DataFrame, label: str) -> None:
        ledger.record(materialize_batch(staging_table, batch, label), label)
        ratings_table.write(
            ledger.latest(label).withColumnRenamed("game_id", "last_game_id"), label
        )

    return StreamJob(sides, folder, update_leagues, ratings_table.read, "update")
