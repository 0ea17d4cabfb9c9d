"""Incrementally update values that depend on a team's earlier games, without a full history scan.

The ledger stores one row per team and game, with the state needed to resume the calculation. A
second table stores each team's closing (latest) row per season. A batch triggers a recompute from
its earliest changed date, reading the seasons that extend to that date or later in full and only
the closing rows of earlier seasons.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chalkline.functions.values import aliased_columns
from chalkline.operators import elo, form
from chalkline.operators.sides import pivot_sides, stack_sides
from chalkline.operators.skew import join_group_aggregate
from chalkline.runtime import checkpoint
from chalkline.schemas import GAME_ORDER, TEAM_KEY, Schema
from chalkline.sources.dated_table import PeriodPartitionedTable
from chalkline.sources.folders import VersionedFolder
from chalkline.sources.keyed_table import KeyedTable

GAME_FACTS = ("league_id", "season", *GAME_ORDER, "home_win")

_ENTRY = [*TEAM_KEY, "game_id"]
_SEASON = [*TEAM_KEY, "season"]


class Step(NamedTuple):
    """A resumable calculation that adds ``columns`` to games from each team's latest prior row."""

    columns: Schema
    resume: Callable[[DataFrame, DataFrame], DataFrame]


def resume_ratings(sides: DataFrame, standing: DataFrame) -> DataFrame:
    """Add ``elo_pre`` and the post-game ``rating``. Requires both sides of each game."""
    team_cols = [name for name in sides.columns if name not in (*GAME_FACTS, "side")]
    rated_games = elo.elo_ratings(
        pivot_sides(sides, GAME_FACTS, team_cols), start=standing
    ).selectExpr(
        "*",
        "home_elo_pre + home_gain AS home_rating",
        "away_elo_pre - home_gain AS away_rating",
    )
    return stack_sides(rated_games, GAME_FACTS, [*team_cols, "elo_pre", "rating"])


RATINGS = Step({"elo_pre": "double", "rating": "double"}, resume_ratings)
FORM = Step(form.FORM_STATE_SCHEMA, form.resume_form)


class Ledger:
    """Stored results of ``steps`` on ``sides``, which has ``GAME_FACTS`` and a row per team-game.

    ``scope`` is the key to recompute when a game changes: either its teams or its whole league.
    """

    def __init__(
        self, sides: DataFrame, folder: str, scope: Sequence[str], *steps: Step
    ):
        spark = sides.sparkSession
        schema = dict(sides.dtypes)
        ledger_folder = VersionedFolder(spark, f"{folder}/ledger")
        if (
            ledger_folder.matching(f"{folder}/progress/commits/[0-9]*")
            and not ledger_folder.newest()
        ):
            raise FileNotFoundError(
                f"{folder} has past batches but no ledger; use a new folder"
            )
        for step in steps:
            schema |= step.columns
        self._scope, self._steps = list(scope), steps
        self.entries = PeriodPartitionedTable(
            spark, ledger_folder.path, schema, _ENTRY, scope, "season"
        )
        closing_schema = schema | {"games": "bigint"}
        self._closing = KeyedTable(
            spark, f"{folder}/closing", closing_schema, _SEASON, scope
        )

    def record(self, updates: DataFrame, label: str) -> None:
        """Idempotently upsert a batch of new and changed sides, recomputing the affected rows."""
        if not self.entries.has(label):
            self.entries.write(self._redone(updates), label)
        recomputed = self.entries.written_by(label)
        season_entries = self.entries.read_matching(recomputed).join(
            recomputed, _SEASON, "left_semi"
        )
        self._closing.write(
            _get_latest_rows(season_entries, _SEASON, games="count(*)"), label
        )

    def latest(self, label: str) -> DataFrame:
        """Return the latest row and ``games`` count for each team affected by a recorded batch."""
        affected = self._closing.written_by(label)
        closing_rows = self._closing.read_matching(affected).join(
            affected, list(TEAM_KEY), "left_semi"
        )
        return _get_latest_rows(closing_rows, TEAM_KEY, games="sum(games)")

    def _redone(self, updates: DataFrame) -> DataFrame:
        seasons = self.entries.periods_of(updates)
        # New plays can change a game's date, so its previously stored date counts as changed too.
        old_entries = self.entries.read_matching(updates, seasons).join(
            updates, _ENTRY, "left_semi"
        )
        by_scope = updates.union(old_entries.select(*updates.columns)).groupBy(
            *self._scope
        )
        start_dates = checkpoint(by_scope.agg(*aliased_columns(since="min(game_date)")))

        def filter_by_date(df: DataFrame, condition: str) -> DataFrame:
            return (
                join_group_aggregate(df, start_dates, self._scope)
                .filter(condition)
                .drop("since")
            )

        closing_rows = self._closing.read_matching(updates).drop("games")
        seasons |= self.entries.periods_of(
            filter_by_date(closing_rows, "game_date >= since")
        )
        stored_entries = self.entries.read_matching(updates, seasons)
        prior_entries = filter_by_date(
            stored_entries.unionByName(closing_rows), "game_date < since"
        )
        initial_state = checkpoint(_get_latest_rows(prior_entries, TEAM_KEY))
        unchanged = stored_entries.join(updates, _ENTRY, "left_anti").select(
            *updates.columns
        )
        sides = updates.unionByName(filter_by_date(unchanged, "game_date >= since"))
        for step in self._steps:
            sides = step.resume(sides, initial_state)
        return sides


def _get_latest_rows(
    df: DataFrame, keys: Sequence[str], **aggregates: str
) -> DataFrame:
    values = F.struct(
        *(name for name in df.columns if name not in (*keys, *aggregates))
    )
    latest = df.groupBy(*keys).agg(
        *aliased_columns(last=F.max_by(values, F.struct(*GAME_ORDER)), **aggregates)
    )
    return latest.select(*keys, "last.*", *aggregates)
