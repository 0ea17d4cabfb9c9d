"""Team, player and league statistics beyond the win model's inputs."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from chalkline.functions.values import aliased_columns
from chalkline.operators import form
from chalkline.operators.elo import RATING_SCALE, elo_ratings
from chalkline.operators.features import rest_diff
from chalkline.operators.games import (
    OFFENSE_SUM_EXPRS,
    flag_plays,
    game_results,
    game_totals,
    regular_season,
    finalize_game_results,
)
from chalkline.operators.ordered import OrderedGroups
from chalkline.operators.sides import pivot_sides, stack_sides
from chalkline.operators.skew import join_group_aggregate
from chalkline.operators.timelines import apply_team_history_transforms
from chalkline.schemas import GAME_ORDER

SEASON_KEY = ("league_id", "season")
DEFENSE_METRICS = ("yards_allowed", "epa_allowed", "pressure_rate")
DEFENSE_FORM = tuple(f"rolling_{name}" for name in DEFENSE_METRICS)

_YARDS_AND_EPA = {
    name: OFFENSE_SUM_EXPRS[name] for name in ("yards_sum", "epa_sum", "epa_count")
}
DEFENSE_SUM_EXPRS = {
    **_YARDS_AND_EPA,
    "dropbacks": "int(pass_attempt = 1)",
    "pressures": "IF(pass_attempt = 1 AND (sack = 1 OR qb_hit = 1), 1, 0)",
}

# How a drive can end, going by its last play. The first that applies counts.
_DRIVE_OUTCOMES = {
    "turnover": "is_turnover",
    "touchdown": "touchdown = 1",
    "punt": "play_type = 'punt'",
    "field_goal": "play_type = 'field_goal'",
    "other": "true",
}


def team_season_offense(plays: DataFrame) -> DataFrame:
    """Each team's yards, points, EPA per play and touchdowns per snap over a season."""
    tallies = {
        **_YARDS_AND_EPA,
        "snaps": "int(play_type IN ('pass', 'run'))",
        "touchdowns": "IF(play_type IN ('pass', 'run') AND touchdown = 1, 1, 0)",
    }
    games = finalize_game_results(game_totals(plays, tallies))
    sides = stack_sides(games, SEASON_KEY, ["team", "score", *tallies])
    return sides.groupBy(*SEASON_KEY, "team").agg(
        *aliased_columns(
            games="count(*)",
            yards="nvl(sum(yards_sum), 0)",
            yards_per_game="nvl(sum(yards_sum), 0) / count(*)",
            epa_per_play="try_divide(sum(epa_sum), sum(epa_count))",
            points_per_game="avg(score)",
            touchdown_rate="try_divide(sum(touchdowns), sum(snaps))",
        )
    )


def team_defense_form(totals: DataFrame) -> DataFrame:
    """What each defense allowed in every game, and the means over its previous three games.

    ``totals`` are game totals that include the ``DEFENSE_TALLIES``.
    """
    sides = stack_sides(
        finalize_game_results(totals),
        ["league_id", *GAME_ORDER],
        ["team"],
        DEFENSE_SUM_EXPRS,
    )
    allowed = sides.selectExpr(
        "*",
        "opponent_yards_sum AS yards_allowed",
        "try_divide(opponent_epa_sum, opponent_epa_count) AS epa_allowed",
        "try_divide(opponent_pressures, opponent_dropbacks) AS pressure_rate",
    )
    rolling = partial(
        form.lagged_rolling_mean, measures={name: name for name in DEFENSE_METRICS}
    )
    rolled = apply_team_history_transforms(allowed, rolling)
    return rolled.select(
        "game_id", "side", "league_id", "team", *DEFENSE_METRICS, *DEFENSE_FORM
    )


def passer_form(plays: DataFrame) -> DataFrame:
    """Each passer's efficiency in every game and over all of their earlier dropbacks."""
    passes = flag_plays(regular_season(plays)).filter(
        "pass_attempt = 1 AND passer_id IS NOT NULL"
    )
    outings = passes.groupBy("passer_id", "game_id").agg(
        *aliased_columns(
            dropbacks="count(*)",
            interceptions="count_if(interception = 1)",
            epa_sum="sum(epa)",
            epa_count="count(epa)",
        )
    )
    dated = join_group_aggregate(
        outings, game_results(plays).select(*GAME_ORDER), ["game_id"]
    )
    careers = OrderedGroups.of(dated, ["passer_id"], GAME_ORDER).with_totals_before(
        prior_dropbacks="dropbacks",
        prior_epa_sum="epa_sum",
        prior_epa_count="epa_count",
    )
    return careers.rows.selectExpr(
        "passer_id",
        "game_id",
        "game_date",
        "dropbacks",
        "interceptions",
        "try_divide(epa_sum, epa_count) AS epa_per_dropback",
        "prior_dropbacks",
        "try_divide(prior_epa_sum, prior_epa_count) AS prior_epa_per_dropback",
    )


def drive_summaries(plays: DataFrame) -> DataFrame:
    """Each unbroken possession of a regular-season game, and how it ended."""
    possessions = flag_plays(regular_season(plays)).filter(
        "posteam IN (home_team, away_team)"
    )
    # Endings travel as numbers, which keeps the aggregate in a hash table.
    cases = (
        f"WHEN {rule} THEN {number}"
        for number, rule in enumerate(_DRIVE_OUTCOMES.values(), 1)
    )
    snaps = possessions.selectExpr(
        "game_id",
        "play_id",
        "posteam AS team",
        "is_play",
        "yards_gained",
        "epa",
        f"CASE {' '.join(cases)} END AS ending",
    )
    games = OrderedGroups.of(snaps, ["game_id"], ["play_id"], census=plays)
    return (
        games.with_runs("drive_no", ["team"])
        .rows.groupBy("game_id", "drive_no", "team")
        .agg(
            *aliased_columns(
                first_play_id="min(play_id)",
                last_play_id="max(play_id)",
                plays="count_if(is_play)",
                yards="nvl(sum(yards_gained), 0)",
                total_epa="nvl(sum(epa), 0)",
                ending=f"elt(max_by(ending, play_id), {', '.join(map(repr, _DRIVE_OUTCOMES))})",
            )
        )
    )


def league_standings(games: DataFrame) -> DataFrame:
    """Each season's table from the games with a known score; level teams share a place."""
    team = [*SEASON_KEY, "team"]
    sides = stack_sides(
        games.filter("home_margin IS NOT NULL"),
        keep=[*SEASON_KEY, *GAME_ORDER],
        own=["team", "score"],
        opponent=["score"],
    )
    # A team's wins between two games that it did not win are one winning run.
    schedule = OrderedGroups.of(sides, team, GAME_ORDER).with_totals_before(
        setbacks="int(score <= opponent_score)"
    )
    counts = {
        "wins": "count_if(score > opponent_score)",
        "losses": "count_if(score < opponent_score)",
        "ties": "count_if(score = opponent_score)",
        "points_for": "sum(score)",
        "points_against": "sum(opponent_score)",
    }
    runs = schedule.rows.groupBy(*team, "setbacks").agg(*aliased_columns(**counts))
    records = runs.groupBy(*team).agg(
        *aliased_columns(
            **{name: f"sum({name})" for name in counts},
            win_share="(sum(wins) + sum(ties) / 2) / sum(wins + losses + ties)",
            longest_win_run="int(max(wins))",
        )
    )
    standing = {"_share": "-win_share", "_net": "points_against - points_for"}
    table = (
        OrderedGroups.of(
            records.select("*", *aliased_columns(**standing)),
            SEASON_KEY,
            [*standing, "team"],
        )
        .with_totals_before(_above="1")
        .with_runs("_level", list(standing))
        .with_latest_before(_above_level="IF(starts_run, _above, NULL)")
    )
    return table.rows.selectExpr(
        *records.columns, "int(IF(starts_run, _above, _above_level) + 1) AS place"
    )


def head_to_head(games: DataFrame) -> DataFrame:
    """For every game, the record of the two teams' earlier meetings at either venue."""
    # Margins are kept from the view of the team with the smaller code, and turned back at the end.
    pairings = games.selectExpr(
        "league_id",
        *GAME_ORDER,
        "least(home_team, away_team) AS first_team",
        "greatest(home_team, away_team) AS second_team",
        "home_team < away_team AS first_is_home",
        "IF(first_is_home, home_margin, -home_margin) AS margin",
    )
    rivalries = (
        OrderedGroups.of(
            pairings, ["league_id", "first_team", "second_team"], GAME_ORDER
        )
        .with_totals_before(
            meetings="int(margin IS NOT NULL)",
            first_wins="int(margin > 0)",
            second_wins="int(margin < 0)",
            margin_sum="margin",
        )
        .with_latest_before(last_meeting="IF(margin IS NULL, NULL, game_date)")
    )
    return rivalries.rows.selectExpr(
        "game_id",
        "meetings",
        "IF(first_is_home, first_wins, second_wins) AS home_team_wins",
        "IF(first_is_home, second_wins, first_wins) AS away_team_wins",
        "try_divide(IF(first_is_home, margin_sum, -margin_sum), meetings) AS mean_margin",
        "last_meeting",
    )


def home_and_rest_advantage(games: DataFrame) -> DataFrame:
    """Home results by season and better rested side, with totals, beside what Elo expected."""
    game = ["game_id", "season", "home_margin", "home_win", "home_expected"]
    schedule = stack_sides(
        elo_ratings(games), [*game, "league_id", "game_date"], ["team"]
    )
    sides = apply_team_history_transforms(schedule, form.rest_days)
    scored = rest_diff(pivot_sides(sides, game, ["days_rest"])).filter(
        "home_margin IS NOT NULL"
    )
    labelled = scored.selectExpr(
        "*",
        "CASE sign(rest_diff) WHEN 1 THEN 'home' WHEN -1 THEN 'away' ELSE 'equal' END AS rested",
    )
    cells = labelled.cube("season", "rested").agg(
        *aliased_columns(
            games="count(*)",
            home_win_rate="avg(home_win)",
            mean_margin="avg(home_margin)",
            expected_rate="avg(home_expected)",
        )
    )
    return cells.selectExpr(
        "nvl(string(season), 'all') AS season_label",
        "nvl(rested, 'all') AS rested",
        "* EXCEPT (season, rested)",
        f"{RATING_SCALE} * log10(try_divide(home_win_rate, 1 - home_win_rate)) AS elo_points",
    )
