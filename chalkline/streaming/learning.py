"""Online training of the network as games finish."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chalkline import schemas
from chalkline.functions.values import aliased_columns, utc_date
from chalkline.models.network import Network, dense_forward, network_to_df, get_network
from chalkline.models.online import score_and_train_online
from chalkline.operators import features, form, games
from chalkline.operators.sides import pivot_sides, stack_sides
from chalkline.runtime import checkpoint, checkpoint_with_metric
from chalkline.sources.dated_table import PeriodPartitionedTable
from chalkline.sources.keyed_table import AppendOnlyTable
from chalkline.streaming.job import StreamJob, materialize_batch
from chalkline.streaming.ledger import FORM, GAME_FACTS, RATINGS, Ledger

SCORE_LOG = {
    "game_id": "string",
    "league_id": "bigint",
    "season": "int",
    "game_date": "date",
    "home_win": "int",
    "starting_model_prob": "double",
    "home_win_prob": "double",
}

# A night game ends on the UTC day after its game date, so it is safely final after two days.
DAYS_UNTIL_FINAL = 2

_GAME = ["game_id", "league_id"]
_LEAGUE = ["league_id"]
_PROGRESS_AGGREGATES = {
    "clock": "min(game_seconds_remaining)",
    "published_at": "max(published_at)",
}
_BOX_SCORES = schemas.BOX_SCORES | {"clock": "int", "published_at": "timestamp"}


def model_updates(
    plays: DataFrame, start: Network, feed_ended: bool, folder: str
) -> StreamJob:
    """Create a job that scores each finished game with a known result once, then trains on it.

    A game is finished when its clock reaches zero, or when any play is published at least two days
    after its date, which also covers games whose last rows never arrive. If ``feed_ended`` is set,
    reading the result flushes all pending games.

    The log holds each game's probability from both the online network and the frozen initial one.
    If late data changes a logged game's date or label, the log is updated, but the game is not
    rescored or trained on again. The network is saved after each batch under the batch's label.
    """
    spark = plays.sparkSession
    box_scores = games.finalize_box_scores(
        games.game_totals(plays, **_PROGRESS_AGGREGATES), *_PROGRESS_AGGREGATES
    )
    arrivals_table = AppendOnlyTable(spark, f"{folder}/arrivals", _BOX_SCORES)
    ledger = Ledger(_to_team_rows(box_scores), folder, _LEAGUE, RATINGS, FORM)
    pending_table = AppendOnlyTable(spark, f"{folder}/waiting", _BOX_SCORES)
    models_table = AppendOnlyTable(
        spark, f"{folder}/models", schemas.SAVED_MODELS | {"today": "date"}
    )
    score_log = PeriodPartitionedTable(
        spark, f"{folder}/scores", SCORE_LOG, _GAME, _LEAGUE, "season"
    )

    def process_batch(batch: DataFrame, label: str) -> None:
        updates = materialize_batch(arrivals_table, batch, label)
        ledger.record(_to_team_rows(updates), label)
        score_and_train(updates, label)

    def score_and_train(updates: DataFrame, label: str, flush: bool = False) -> None:
        # The score log is written last, so its latest label identifies the last completed batch.
        completed = score_log.labels()
        if label in completed:
            return
        network, as_of_date = start, date.min
        if completed:
            model_df = models_table.written_by(completed[-1])
            network = get_network(model_df, completed[-1])
            as_of_date = model_df.select("today").first()[0]
            unchanged = pending_table.written_by(completed[-1]).join(
                updates, _GAME, "left_anti"
            )
            updates = updates.unionByName(unchanged)
        with_publish_date = updates.withColumn("published_on", utc_date("published_at"))
        candidates, max_publish_date = checkpoint_with_metric(
            with_publish_date, "max(published_on)"
        )
        as_of_date = max(as_of_date, max_publish_date or as_of_date)
        is_finished = F.expr(f"{flush} OR (clock <= 0) IS TRUE") | (
            F.date_add("game_date", DAYS_UNTIL_FINAL)
            <= F.lit(as_of_date.isoformat()).cast("date")
        )

        logged = score_log.read_matching(candidates)
        ready_games = checkpoint(
            candidates.filter(is_finished & F.col("home_margin").isNotNull()).join(
                logged, _GAME, "left_anti"
            )
        )
        sides = ledger.entries.read_matching(ready_games).join(
            ready_games, _GAME, "left_semi"
        )
        matchups = features.with_differences(
            pivot_sides(sides, GAME_FACTS, schemas.PREGAME)
        )
        features_df = features.feature_matrix(matchups)
        training_df = checkpoint(features_df.select(*GAME_FACTS, *schemas.FEATURES))
        pre_update_prob, updated_network = score_and_train_online(training_df, network)
        score_cols = aliased_columns(
            starting_model_prob=dense_forward(start), home_win_prob=pre_update_prob
        )
        corrected_entries = candidates.join(
            logged.drop("season", "game_date", "home_win"), _GAME
        )
        new_entries = training_df.select("*", *score_cols).select(*SCORE_LOG)

        model_df = network_to_df(spark, updated_network, label)
        models_table.write(
            model_df.withColumn("today", F.lit(as_of_date.isoformat())), label
        )
        pending_table.write(candidates.filter(~is_finished), label)
        score_log.write(new_entries.union(corrected_entries.select(*SCORE_LOG)), label)

    def read_result() -> DataFrame:
        completed = score_log.labels()
        if (
            feed_ended
            and completed
            and not (pending := pending_table.written_by(completed[-1])).isEmpty()
        ):
            score_and_train(pending, f"{completed[-1]}-end", flush=True)
        return score_log.read().drop("season")

    return StreamJob(box_scores, folder, process_batch, read_result, "update")


def _to_team_rows(box_scores: DataFrame) -> DataFrame:
    return stack_sides(box_scores, GAME_FACTS, ["team", *form.FORM_METRICS.values()])
