"""Leverage of each remaining game: both teams' first-place probability given a win or a loss.

Grouping trials by a game's result would leave too few samples for an upset, and re-simulating the
season per game would be quadratic in games. Instead, each projection trial is re-evaluated with
each game forced both ways. Only two teams' records change, so the trial's top three are enough to
determine first place.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from chalkline.functions.values import aliased_columns
from chalkline.operators import projection
from chalkline.operators.ordered import over
from chalkline.operators.skew import dispatch_by_group_size, join_group_aggregate
from chalkline.schemas import SIDES, TEAM_KEY

# Each result's index is the number of wins it adds.
_RESULTS = ("loss", "win")
_TOTALS_SCHEMA = "event_id string, side string, loss bigint, win bigint"
_LEADERS = 3


def game_stakes(
    teams: DataFrame, games: DataFrame, trials: int = projection.TRIALS, seed: int = 0
) -> DataFrame:
    """Add each side's ``first_if_win`` and ``first_if_loss``, and the ``stake``, to the games.

    Inputs match :func:`chalkline.operators.projection.project_standings`, and tied teams share
    first place in the same way. ``stake`` is the swing in first-place probability summed over both
    sides: 0 if the result affects neither, and 2 if it decides which of them finishes first.
    """
    title_scale = projection.title_scale_factor(trials)
    simulate = partial(_simulate_forced_results_local, title=title_scale)
    totals = dispatch_by_group_size(
        projection.team_schedules(teams, games, seed),
        ["league_id"],
        in_task=partial(
            projection.play_in_tasks,
            trials=trials,
            play=simulate,
            layout=_TOTALS_SCHEMA,
        ),
        distributed=partial(
            _simulate_forced_results_distributed, trials=trials, title=title_scale
        ),
    )
    probability_exprs = {
        f"{side}_first_if_{result}": f"sum(IF(side = '{side}', {result}, 0)) / {title_scale * trials}"
        for side in SIDES
        for result in reversed(_RESULTS)
    }
    stake_expr = " + ".join(
        f"({side}_first_if_win - {side}_first_if_loss)" for side in SIDES
    )
    estimates = totals.groupBy("event_id").agg(*aliased_columns(**probability_exprs))
    return games.join(estimates, "event_id").selectExpr("*", f"{stake_expr} AS stake")


def _simulate_forced_results_local(
    schedule: pa.Table, trials: np.ndarray, title: int
) -> pa.Table:
    """Sum each side's scaled title credit over the given trials, for a forced loss and win."""
    simulator = projection.LeagueSimulator(schedule)
    side_indices = np.flatnonzero(simulator.is_home | simulator.is_away)
    team_codes = schedule["team"].take(simulator.firsts)
    team_indices, opponent_indices = (
        pc.index_in(schedule[name].take(side_indices), team_codes).to_numpy()
        for name in ("team", "opponent")
    )

    title_credits = np.zeros((len(_RESULTS), len(side_indices)), np.int64)
    for won, records in simulator.outcomes(trials):
        best_rank, tie_count = _best_rank_excluding_pair(
            simulator.ranks[records], team_indices, opponent_indices, simulator.levels
        )
        for wins, total in enumerate(title_credits):
            win_delta = wins - won[:, side_indices]
            team_rank = simulator.ranks[records[:, team_indices] + win_delta]
            opponent_rank = simulator.ranks[records[:, opponent_indices] - win_delta]
            num_winners = (
                1 + tie_count * (team_rank == best_rank) + (team_rank == opponent_rank)
            )
            total += np.where(
                team_rank <= np.minimum(best_rank, opponent_rank),
                title // num_winners,
                0,
            ).sum(axis=0)
    keys = {name: schedule[name].take(side_indices) for name in ("event_id", "side")}
    return pa.table(keys | dict(zip(_RESULTS, title_credits)))


def _best_rank_excluding_pair(
    ranks: np.ndarray,
    team_indices: np.ndarray,
    opponent_indices: np.ndarray,
    sentinel_rank: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best rank among the other teams and its tie count, per trial and team pair."""
    padded = np.pad(ranks, ((0, 0), (0, _LEADERS)), constant_values=sentinel_rank)
    top_ranks = np.partition(padded, range(_LEADERS), axis=1)
    best_rank, tie_count = sentinel_rank, 0
    for position in reversed(range(_LEADERS)):
        rank = top_ranks[:, [position]]
        has_rank = ranks == rank
        other_count = (
            has_rank.sum(axis=1, keepdims=True)
            - has_rank[:, team_indices]
            - has_rank[:, opponent_indices]
        )
        best_rank = np.where(other_count > 0, rank, best_rank)
        tie_count = np.where(other_count > 0, other_count, tie_count)
    return best_rank, tie_count


def _simulate_forced_results_distributed(
    schedule: DataFrame, trials: int, title: int
) -> DataFrame:
    simulated_games, outcomes = projection.simulate_games_distributed(schedule, trials)
    trial_key = ["league_id", "trial"]
    leaders = (
        outcomes.groupBy(*trial_key, "share")
        .agg(*aliased_columns(level="count(*)"))
        .selectExpr("*", f"row_number() {over(trial_key, ['share DESC'])} AS place")
        .filter(f"place <= {_LEADERS}")
        .groupBy(*trial_key)
        .agg(
            *aliased_columns(
                leaders="sort_array(collect_list(struct(share, level)), false)"
            )
        )
    )
    record_expr = "struct(final_points, games, share)"
    team_records = outcomes.selectExpr(*trial_key, "team", f"{record_expr} AS own")
    opponent_records = outcomes.selectExpr(
        *trial_key, "team AS opponent", f"{record_expr} AS rival"
    )
    sides = simulated_games.join(team_records, [*TEAM_KEY, "trial"]).join(
        opponent_records, [*trial_key, "opponent"]
    )

    def build_other_count_expr(leader: str) -> str:
        share = f"{leader}.share"
        return f"{leader}.level - int(own.share = {share}) - int(rival.share = {share})"

    def build_title_credit_expr(wins: int) -> str:
        team_share = f"(own.final_points + {wins} - int(won)) / own.games"
        opponent_share = f"(rival.final_points - {wins} + int(won)) / rival.games"
        num_winners = f"1 + IF({team_share} = best.share, {build_other_count_expr('best')}, 0) + int({team_share} = {opponent_share})"
        return f"IF({team_share} >= greatest(best.share, {opponent_share}), {title} DIV ({num_winners}), 0)"

    best_other_expr = f"get(filter(leaders, leader -> {build_other_count_expr('leader')} > 0), 0) AS best"
    credit_exprs = (
        f"{build_title_credit_expr(wins)} AS {result}"
        for wins, result in enumerate(_RESULTS)
    )
    joined = join_group_aggregate(sides, leaders, trial_key).selectExpr(
        "*", best_other_expr
    )
    return joined.selectExpr("event_id", "side", *credit_exprs)
