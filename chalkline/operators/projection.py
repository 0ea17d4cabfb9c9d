"""Project final standings by Monte Carlo simulation of the remaining games.

Each random draw is a hash of the game and the trial, so outcomes are deterministic across tasks,
retries and reruns. Trials can therefore run independently: each league's trials are sharded across
tasks according to its size, and each task returns only a few sums per team. A league with too many
teams and games for one task runs the same trials using joins and aggregations.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chalkline.functions.values import aliased_columns
from chalkline.operators.ordered import over
from chalkline.operators.sides import stack_sides
from chalkline.operators.skew import dispatch_by_group_size, join_group_aggregate
from chalkline.runtime import checkpoint, get_shuffle_partitions
from chalkline.schemas import SIDES, TEAM_KEY, both_sides

# A probability estimated from this many trials has a standard error of at most 0.005.
TRIALS = 10_000

# The number of draws (trials times rows) per task and per in-memory batch.
_TASK_DRAWS, _DRAWS_AT_ONCE = 1 << 24, 1 << 18
_TOTALS_SCHEMA = "league_id bigint, team string, places bigint, titles bigint"
# The five primes of XXH64, the hash behind Spark's ``xxhash64``.
_XXHASH_PRIMES = np.array(
    [
        0x9E3779B185EBCA87,
        0xC2B2AE3D27D4EB4F,
        0x165667B19E3779F9,
        0x85EBCA77C2B2AE63,
        0x27D4EB2F165667C5,
    ],
    np.uint64,
)


def latest_standings(standings: DataFrame) -> DataFrame:
    """Return the standings for each league's latest season."""
    latest_seasons = standings.groupBy("league_id").agg(
        *aliased_columns(season="max(season)")
    )
    return join_group_aggregate(
        standings, latest_seasons, ["league_id", "season"], "left_semi"
    )


def remaining_games(predictions: DataFrame, teams: DataFrame) -> DataFrame:
    """Return predicted games between two different known teams, deduplicated to the lowest id."""
    games = predictions.filter("home_team_abbr != away_team_abbr")
    matchups = games.groupBy("league_id", *both_sides("team_abbr"), "commence_time")
    games = matchups.agg(
        *aliased_columns(game="min(struct(event_id, home_win_prob))")
    ).selectExpr(
        "league_id", "game.*", *(f"{side}_team_abbr AS {side}_team" for side in SIDES)
    )
    for team_col in both_sides("team"):
        known_teams = teams.selectExpr("league_id", f"team AS {team_col}")
        games = games.join(known_teams, ["league_id", team_col], "left_semi")
    return games


def project_standings(
    teams: DataFrame, games: DataFrame, trials: int = TRIALS, seed: int = 0
) -> DataFrame:
    """Add ``remaining``, ``expected_wins``, ``mean_place`` and ``first_prob`` to the standings.

    The first two are exact and the others are estimates. In each trial, a team's place is 1 plus
    the number of teams with a higher win rate, and teams tied for first split the title equally.
    """
    title_scale = title_scale_factor(trials)
    schedule = checkpoint(team_schedules(teams, games, seed))
    # Sum probabilities as decimals so that the result does not depend on row order.
    win_prob = (
        "CAST(IF(side = 'home', home_win_prob, 1 - home_win_prob) AS decimal(19, 18))"
    )
    remaining_stats = schedule.groupBy(*TEAM_KEY).agg(
        *aliased_columns(
            remaining="count(side)", gained=f"double(nvl(sum({win_prob}), 0))"
        )
    )
    simulate = partial(_simulate_standings_local, title=title_scale)
    totals = dispatch_by_group_size(
        schedule,
        ["league_id"],
        in_task=partial(
            play_in_tasks, trials=trials, play=simulate, layout=_TOTALS_SCHEMA
        ),
        distributed=partial(
            _simulate_standings_distributed, trials=trials, title=title_scale
        ),
    )
    estimates = totals.groupBy(*TEAM_KEY).agg(
        *aliased_columns(
            mean_place=f"sum(places) / {trials}",
            first_prob=f"sum(titles) / {title_scale * trials}",
        )
    )
    joined = teams.join(remaining_stats, list(TEAM_KEY)).join(estimates, list(TEAM_KEY))
    return joined.selectExpr(
        *teams.columns,
        "remaining",
        "wins + gained AS expected_wins",
        "mean_place",
        "first_prob",
    )


def team_schedules(teams: DataFrame, games: DataFrame, seed: int) -> DataFrame:
    """Return one row per side of each game, and one with a null ``side`` per team with no games."""
    seeded_games = games.selectExpr(
        "*",
        f"xxhash64({seed}L, event_id) AS lot",
        "away_team AS home_opponent",
        "home_team AS away_opponent",
    )
    shared_cols = ["league_id", "event_id", "lot", "home_win_prob"]
    records = teams.selectExpr(
        *TEAM_KEY, "wins + ties / 2 AS points", "wins + losses + ties AS played"
    )
    return records.join(
        stack_sides(seeded_games, shared_cols, ["team", "opponent"]),
        list(TEAM_KEY),
        "left",
    )


def title_scale_factor(trials: int) -> int:
    """Return the fixed-point scale of one title, so sums of split titles are order-independent."""
    if trials < 1:
        raise ValueError(f"Need at least one trial, not {trials}")
    return 2**62 // trials


def generate_uniform_draws(game_seeds: np.ndarray, trials: np.ndarray) -> np.ndarray:
    """Return a draw in [0, 1) per trial and seed, matching Spark's ``xxhash64(lot, trial)``."""
    prime1, prime2, prime3, prime4, prime5 = _XXHASH_PRIMES

    def rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
        return (values << bits) | (values >> (64 - bits))

    state = np.full(1, 42, np.uint64)
    for word in (game_seeds.view(np.uint64), trials.astype(np.uint64)[:, None]):
        state = (state + prime5 + 8) ^ (rotate_left(word * prime2, 31) * prime1)
        state = rotate_left(state, 27) * prime1 + prime4
        state = (state ^ (state >> 33)) * prime2
        state = (state ^ (state >> 29)) * prime3
        state ^= state >> 32
    return (state >> 11) / 2**53


class LeagueSimulator:
    """In-memory simulator for one league's :func:`team_schedules` rows, sorted by team.

    Every possible final record is ranked by win rate up front, so that trials need no sort.
    ``ranks`` has ``levels`` distinct values, where 0 is the best.
    """

    def __init__(self, schedule: pa.Table):
        team_ids = (
            schedule["team"].combine_chunks().dictionary_encode().indices.to_numpy()
        )
        self.firsts = np.flatnonzero(np.diff(team_ids, prepend=-1))
        self.is_home, self.is_away = (
            schedule["side"].to_numpy() == side for side in SIDES
        )
        self.lots, self.chances = (
            schedule[name].fill_null(0).to_numpy() for name in ("lot", "home_win_prob")
        )
        points, played = (
            schedule[name].to_numpy()[self.firsts] for name in ("points", "played")
        )

        remaining = np.add.reduceat(
            self.is_home | self.is_away, self.firsts, dtype=np.int64
        )
        team_index = np.repeat(np.arange(len(self.firsts)), remaining + 1)
        self.winless = np.flatnonzero(np.diff(team_index, prepend=-1))
        extra_wins = np.arange(len(team_index)) - self.winless[team_index]
        win_rates = (points[team_index] + extra_wins) / (played + remaining)[team_index]
        distinct_rates, self.ranks = np.unique_inverse(-win_rates)
        self.levels = len(distinct_rates)

    def outcomes(self, trials: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield a per-row win mask and each team's index into ``ranks`` for each trial batch."""
        batch_size = max(1, _DRAWS_AT_ONCE // len(self.lots))
        for start in range(0, len(trials), batch_size):
            home_won = (
                generate_uniform_draws(self.lots, trials[start : start + batch_size])
                < self.chances
            )
            won = np.where(home_won, self.is_home, self.is_away)
            yield won, self.winless + np.add.reduceat(
                won, self.firsts, axis=1, dtype=np.int64
            )


def play_in_tasks(
    schedule: DataFrame,
    trials: int,
    play: Callable[[pa.Table, np.ndarray], pa.Table],
    layout: str,
) -> DataFrame:
    """Call ``play`` on each league's rows, sorted by team, once per shard of the trials."""

    def simulate_shard(league: pa.Table) -> pa.Table:
        trial_ids = np.arange(
            league["share_no"][0].as_py(), trials, league["shares"][0].as_py()
        )
        return play(league.sort_by("team"), trial_ids)

    shard_count_expr = (
        f"int(least(ceil(count(*) * {trials} / {_TASK_DRAWS}), {trials}))"
    )
    shard_counts = schedule.groupBy("league_id").agg(
        *aliased_columns(shares=shard_count_expr)
    )
    replicated = join_group_aggregate(schedule, shard_counts, ["league_id"]).selectExpr(
        "*", "explode(sequence(0, shares - 1)) AS share_no"
    )
    # The data is small but compute-heavy, so set the partition count to prevent coalescing.
    keys = ["league_id", "share_no"]
    partitioned = replicated.repartition(
        get_shuffle_partitions(schedule.sparkSession), *keys
    )
    return partitioned.groupBy(*keys).applyInArrow(simulate_shard, layout)


def simulate_games_distributed(
    schedule: DataFrame, trials: int
) -> tuple[DataFrame, DataFrame]:
    """Return per ``trial`` the schedule with ``won``, and team records with win rate ``share``."""
    partitioned = schedule.repartition(get_shuffle_partitions(schedule.sparkSession))
    home_won = f"shiftrightunsigned(xxhash64(lot, trial), 11) / {2**53} < home_win_prob"
    simulated = partitioned.withColumn(
        "trial", F.explode(F.expr(f"sequence(0L, {trials - 1}L)"))
    )
    simulated = simulated.selectExpr("*", f"(side = 'home') = ({home_won}) AS won")
    records = simulated.groupBy(*TEAM_KEY, "points", "played", "trial").agg(
        *aliased_columns(
            final_points="points + count_if(won)", games="played + count(side)"
        )
    )
    win_rates = records.selectExpr(
        "* EXCEPT (points, played)", "final_points / games AS share"
    )
    return simulated, checkpoint(win_rates)


def _simulate_standings_local(
    schedule: pa.Table, trials: np.ndarray, title: int
) -> pa.Table:
    """Sum each team's finishing places and scaled titles over the given trials."""
    simulator = LeagueSimulator(schedule)
    places, titles = np.zeros((2, len(simulator.firsts)), np.int64)
    for _, records in simulator.outcomes(trials):
        rank_bins = (
            simulator.ranks[records]
            + simulator.levels * np.arange(len(records))[:, None]
        )
        bin_counts = np.bincount(
            rank_bins.ravel(), minlength=len(records) * simulator.levels
        )
        teams_ahead = (
            bin_counts.reshape(len(records), -1).cumsum(axis=1).ravel() - bin_counts
        )[rank_bins]
        places += (1 + teams_ahead).sum(axis=0)
        titles += np.where(teams_ahead == 0, title // bin_counts[rank_bins], 0).sum(
            axis=0
        )
    keys = schedule.select(TEAM_KEY).take(simulator.firsts)
    return keys.append_column("places", pa.array(places)).append_column(
        "titles", pa.array(titles)
    )


def _simulate_standings_distributed(
    schedule: DataFrame, trials: int, title: int
) -> DataFrame:
    _, outcomes = simulate_games_distributed(schedule, trials)
    keys = ["league_id", "trial", "share"]
    team_counts = outcomes.groupBy(*keys).agg(*aliased_columns(level="count(*)"))
    ranked = team_counts.selectExpr(
        "*", f"sum(level) {over(keys[:2], ['share DESC'])} - level AS ahead"
    )
    return join_group_aggregate(outcomes, ranked, keys).selectExpr(
        *TEAM_KEY,
        "1 + ahead AS places",
        f"IF(ahead = 0, {title} DIV level, 0) AS titles",
    )
