"""Aggregate plays into game results and both sides' box scores in a single pass.

All rows of a game must have the same league, season and teams. Every row should hold the final
scores, because a game with running scores is assigned those of its opening play.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chalkline.functions.plays import is_play, is_success, is_turnover
from chalkline.functions.values import aliased_columns, nan_to_null
from chalkline.operators.sides import prefix_columns
from chalkline.operators.skew import broadcast_if_small
from chalkline.runtime import checkpoint_with_metric
from chalkline.schemas import GAME_RESULTS, MEASURES, SIDES

GAME_KEY = ("game_id", "league_id", "season", "home_team", "away_team")

# Per-play expressions summed for each offense. The sums are additive across batches.
OFFENSE_SUM_EXPRS = {
    "row_count": "1",
    "play_count": "int(is_play)",
    "epa_sum": "epa",
    "epa_count": "int(epa IS NOT NULL)",
    "yards_sum": "yards_gained",
    "yards_count": "int(yards_gained IS NOT NULL)",
    "success_count": "int(is_success)",
    "turnover_count": "int(is_turnover)",
    "pass_count": "coalesce(pass_attempt, 0)",
    "rush_count": "coalesce(rush_attempt, 0)",
}

_CLOCK_COLUMN = "game_seconds_remaining"


def regular_season(plays: DataFrame, season_type: str = "REG") -> DataFrame:
    """Filter plays by season type, defaulting to the regular season."""
    return plays.filter(plays["season_type"] == season_type)


def reconcile_games(plays: DataFrame) -> DataFrame:
    """Filter raw plays to the regular season and resolve league, season and team conflicts by game.

    Each value comes from the game's row with the lowest clock, with ties broken by the smallest
    value. Only games with conflicting rows are joined back.
    """
    regular_plays = regular_season(plays)
    attribute_cols = GAME_KEY[1:]
    variants = regular_plays.groupBy(*GAME_KEY).agg(
        *aliased_columns(clock=f"min({_CLOCK_COLUMN})")
    )
    first_value_template = "min(struct(clock IS NULL, clock, {0})).{0} AS {0}"
    first_values_sql = ", ".join(map(first_value_template.format, attribute_cols))
    games = variants.groupBy("game_id").agg(
        *aliased_columns(variants="count(*)", _first=f"struct({first_values_sql})")
    )
    conflicts, conflict_count = checkpoint_with_metric(
        games.filter("variants > 1").drop("variants")
    )
    if conflict_count == 0:
        return regular_plays
    joined = regular_plays.join(
        broadcast_if_small(conflicts, conflict_count), "game_id", "left"
    )
    resolved_cols = {
        name: F.coalesce(f"_first.{name}", name) for name in attribute_cols
    }
    return joined.withColumns(resolved_cols).drop("_first")


def offensive_plays(plays: DataFrame) -> DataFrame:
    """Keep rows with a team in possession and rename ``posteam`` to ``team``."""
    return plays.filter("posteam IS NOT NULL").withColumnRenamed("posteam", "team")


def flag_plays(plays: DataFrame) -> DataFrame:
    """Replace NaN with null and add ``is_play``, ``is_turnover`` and ``is_success``."""
    return plays.withColumns(
        {
            "epa": nan_to_null("epa"),
            "yards_gained": nan_to_null("yards_gained"),
            "is_play": is_play("play_type"),
            "is_turnover": is_turnover("interception", "fumble_lost"),
            "is_success": is_success("epa"),
        }
    )


def season_counts(plays: DataFrame) -> DataFrame:
    """Count the rows per season."""
    return plays.groupBy("season").agg(*aliased_columns(play_rows="count(*)"))


def team_game_stats(plays: DataFrame) -> DataFrame:
    """Compute offensive metrics per regular-season game and team in possession. Supports streaming.

    Only ``plays`` excludes penalised snaps; every other metric covers all of the team's rows.
    """
    offense = offensive_plays(flag_plays(regular_season(plays)))
    agg_exprs = {name: f"sum({expr})" for name, expr in OFFENSE_SUM_EXPRS.items()}
    totals = offense.groupBy("game_id", "team").agg(*aliased_columns(**agg_exprs))
    return totals.selectExpr("game_id", "team", *_metric_exprs(prefix=""))


def game_totals(
    plays: DataFrame,
    tallies: Mapping[str, str] = OFFENSE_SUM_EXPRS,
    per: Sequence[str] = (),
    **extra_aggs: str,
) -> DataFrame:
    """Compute mergeable partial aggregates for each regular-season game. Supports streaming.

    The result holds the aggregates used to derive date and score, each side's sums of ``tallies``,
    and any SQL aggregates in ``extra_aggs``. All are fixed-width, so plays are combined map-side
    before the shuffle. ``per`` lists additional grouping columns.
    """
    regular_plays = (
        flag_plays(regular_season(plays)) if tallies else regular_season(plays)
    )
    agg_exprs = {
        name: f"{agg_func}({expr})"
        for name, (agg_func, expr) in _aggregation_specs(tallies).items()
    }
    return regular_plays.groupBy(*GAME_KEY, *per).agg(
        *aliased_columns(**agg_exprs, **extra_aggs)
    )


def merge_game_totals(
    totals: DataFrame, per: Sequence[str] = (), **extra_aggs: str
) -> DataFrame:
    """Merge each game's :func:`game_totals` rows, adding any SQL aggregates in ``extra_aggs``."""
    agg_exprs = {
        name: f"{agg_func}({name})"
        for name, (agg_func, _) in _aggregation_specs(OFFENSE_SUM_EXPRS).items()
    }
    return totals.groupBy(*GAME_KEY, *per).agg(
        *aliased_columns(**agg_exprs, **extra_aggs)
    )


def finalize_game_results(totals: DataFrame) -> DataFrame:
    """Add date, scores and labels to game totals.

    Each game uses the first date and the last scores when its rows are ordered by clock ascending,
    nulls last. Ties on the clock are broken by the value.
    """
    score_exprs = [
        f"coalesce({side}_unclocked_score, {_unpack_value(f'{side}_clocked_score')}) AS {side}_score"
        for side in SIDES
    ]
    date_expr = f"coalesce(date_from_unix_date({_unpack_value('clocked_date')}), least_date) AS game_date"
    return game_labels(totals.selectExpr("*", date_expr, *score_exprs))


def game_labels(games: DataFrame) -> DataFrame:
    """Add ``home_margin`` and the ``home_win`` label. Ties and null scores count as home losses."""
    return games.selectExpr(
        "*",
        "home_score - away_score AS home_margin",
        "IF(home_score > away_score, 1, 0) AS home_win",
    )


def game_results(plays: DataFrame) -> DataFrame:
    """Return one row per regular-season game, with teams, date, score and label."""
    return finalize_game_results(game_totals(plays, tallies={})).select(*GAME_RESULTS)


def finalize_box_scores(totals: DataFrame, *keep_cols: str) -> DataFrame:
    """Derive results and both sides' metrics from game totals. A side without plays gets nulls."""
    metric_exprs = [expr for side in SIDES for expr in _metric_exprs(prefix=f"{side}_")]
    return finalize_game_results(totals).selectExpr(
        *GAME_RESULTS, *metric_exprs, *keep_cols
    )


def box_scores(plays: DataFrame) -> DataFrame:
    """Return one row per regular-season game, with its result and both sides' metrics."""
    return finalize_box_scores(game_totals(plays))


def side_stats(stats: DataFrame, games: DataFrame, side: str) -> DataFrame:
    """Return the :func:`team_game_stats` rows for each game's home or away team."""
    teams = games.selectExpr("game_id", f"{side}_team AS team")
    return stats.join(teams, ["game_id", "team"])


def assemble_games(games: DataFrame, stats: DataFrame) -> DataFrame:
    """Build box scores by joining separate tables of game results and team statistics."""
    joined = games
    for side in SIDES:
        side_metrics = prefix_columns(
            side_stats(stats, games, side), side, MEASURES
        ).drop("team")
        joined = joined.join(side_metrics, "game_id", "left")
    return joined


def _metric_exprs(prefix: str) -> list[str]:
    return [
        f"{prefix}play_count AS {prefix}plays",
        f"try_divide({prefix}epa_sum, {prefix}epa_count) AS {prefix}epa_per_play",
        f"try_divide({prefix}yards_sum, {prefix}yards_count) AS {prefix}yards_per_play",
        f"{prefix}success_count / {prefix}row_count AS {prefix}success_rate",
        f"{prefix}turnover_count AS {prefix}turnovers",
        f"{prefix}pass_count AS {prefix}pass_attempts",
        f"{prefix}rush_count AS {prefix}rush_attempts",
    ]


def _aggregation_specs(tallies: Mapping[str, str]) -> dict[str, tuple[str, str]]:
    """Map each game totals column to its aggregate function and per-play expression."""
    specs = {
        "clocked_date": ("min", _pack_with_clock("unix_date(game_date)")),
        "least_date": ("min", "game_date"),
    }
    for side in SIDES:
        specs[f"{side}_clocked_score"] = ("max", _pack_with_clock(f"{side}_score"))
        specs[f"{side}_unclocked_score"] = (
            "max",
            f"IF({_CLOCK_COLUMN} IS NULL, {side}_score, NULL)",
        )
        for name, expr in tallies.items():
            specs[f"{side}_{name}"] = (
                "sum",
                f"IF(posteam = {side}_team, {expr}, NULL)",
            )
    return specs


def _pack_with_clock(value: str) -> str:
    """Pack the clock and an int into one bigint that sorts by ``(clock, value)``.

    A struct would force a sort-based aggregation.
    """
    return f"shiftleft(bigint({_CLOCK_COLUMN}), 32) + (bigint({value}) + {2**31})"


def _unpack_value(packed: str) -> str:
    return f"int(({packed} & {2**32 - 1}) - {2**31})"
