"""Per-game Elo ratings. Ties and missing scores count as home losses, and ratings never reset.

Each game updates two teams, so a league's games must be processed in order. A league within the
group limit is replayed in one pass by a single task. A larger league is processed in chronological
blocks, each seeded with the previous block's final ratings. A block that is still too large,
because its league has very many teams, is solved by iterative relaxation: all teams replay their
own games in parallel against their opponents' ratings from the previous sweep, until the ratings
converge. Each sweep resolves at least one more step of every dependency chain, so the fixed point
equals the sequential result. A game propagates under 3% of an opponent's error, so convergence
takes about a dozen sweeps.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chalkline.functions.scoring import cross_entropy
from chalkline.functions.values import aliased_columns
from chalkline.operators.ordered import OrderedGroups, fold_in_order, over
from chalkline.operators.sides import pivot_sides, stack_sides
from chalkline.operators.skew import dispatch_by_group_size, join_group_aggregate
from chalkline.operators.timelines import (
    CHUNK,
    apply_in_overlapping_chunks,
    number_games,
)
from chalkline.runtime import checkpoint, checkpoint_with_metric, group_limit
from chalkline.schemas import GAME_ORDER, SIDES, both_sides

# Elo parameters: initial rating, K-factor, home advantage and points per tenfold change in odds.
BASE_RATING = 1500.0
UPDATE_FACTOR = 20
HOME_ADVANTAGE = 65
RATING_SCALE = 400

ELO_INPUTS = ("game_id", "league_id", "game_date", "home_team", "away_team", "home_win")

_RATINGS = both_sides("elo_pre")
_CONVERGENCE_TOLERANCE = 1e-11
# Block size is this many games per distinct home team, or the group limit if that is larger.
_BLOCK_GAMES_PER_HOST = 8

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Elo:
    """A configurable Elo rating system. ``keys`` partition games into independent competitions.

    ``k`` and ``home_advantage`` are either numbers or names of columns in ``keys``.
    """

    k: float | str = UPDATE_FACTOR
    home_advantage: float | str = HOME_ADVANTAGE
    base: float = BASE_RATING
    scale: float = RATING_SCALE
    keys: Sequence[str] = ("league_id",)

    def home_expected(self) -> Column:
        """Return the home win probability implied by both sides' ``elo_pre``."""
        rating_diff = f"away_elo_pre - home_elo_pre - {self.home_advantage}"
        return F.expr(f"1 / (1 + pow(10, ({rating_diff}) / {self.scale}))")

    def replay(self, games: DataFrame) -> DataFrame:
        """Compute both sides' ``elo_pre`` sequentially, each competition within a single task."""
        return self._follow(games, self.keys, both_sides("team"))

    def relax(self, games: DataFrame) -> DataFrame:
        """Compute both sides' ``elo_pre`` block by block, for competitions of any size."""
        game_columns = [*self.keys, *GAME_ORDER, *both_sides("team"), "home_win"]
        projected = games.select(
            *game_columns, *aliased_columns(**self._known_ratings(games))
        )
        ordered = OrderedGroups.of(projected, self.keys, GAME_ORDER)
        size_expr = f"{_BLOCK_GAMES_PER_HOST} * count(DISTINCT home_team)"
        block_sizes = ordered.rows.groupBy(*self.keys).agg(
            *aliased_columns(
                size=f"greatest({size_expr}, {group_limit(games.sparkSession)})"
            )
        )
        indexed = join_group_aggregate(
            ordered.with_totals_before(earlier="1").rows, block_sizes, self.keys
        )
        blocks, last_block = checkpoint_with_metric(
            indexed.selectExpr(*projected.columns, "earlier DIV size AS block"),
            "nvl(max(block), 0)",
        )
        rated, _ = self._rate_blocks(blocks, range(last_block + 1), standing=None)
        join_keys = [*self.keys, "game_id"]
        # Force a sort-merge join: Spark's size estimate for the ratings shrinks with each step and
        # could trigger a broadcast.
        return games.drop(*_RATINGS).join(
            rated.select(*join_keys, *_RATINGS).hint("merge"), join_keys
        )

    def seeded(self, games: DataFrame, standing: DataFrame) -> DataFrame:
        """Seed each side with its ``rating`` in ``standing``, if any, by keys and ``team``."""
        for side, (name, fallback_expr) in zip(
            SIDES, self._known_ratings(games).items()
        ):
            seeds = standing.selectExpr(
                *self.keys, f"team AS {side}_team", "rating AS _seed"
            )
            joined = join_group_aggregate(
                games, seeds.hint("merge"), [*self.keys, f"{side}_team"], "left"
            )
            games = joined.withColumn(
                name, F.expr(f"nvl(_seed, {fallback_expr})")
            ).drop("_seed")
        return games

    def with_gain(self, rated: DataFrame) -> DataFrame:
        """Add ``home_expected`` and the home team's rating change, ``home_gain``."""
        with_expected = rated.withColumn("home_expected", self.home_expected())
        return with_expected.selectExpr(
            "*", f"{self.k} * (home_win - home_expected) AS home_gain"
        )

    def _rate_blocks(
        self, games: DataFrame, blocks: range, standing: DataFrame | None
    ) -> tuple[DataFrame, DataFrame]:
        """Return the blocks' rated games and final ratings, bisecting to keep scans small."""
        if len(blocks) > 1:
            rated_halves = []
            for half in (blocks[: len(blocks) // 2], blocks[len(blocks) // 2 :]):
                subset = games.filter(f"block BETWEEN {half[0]} AND {half[-1]}")
                subset = checkpoint(subset) if len(half) > 1 else subset
                rated, standing = self._rate_blocks(subset, half, standing)
                rated_halves.append(rated)
            return (
                checkpoint(
                    rated_halves[0].unionByName(rated_halves[1]).hint("rebalance")
                ),
                standing,
            )

        games = games if standing is None else self.seeded(games, standing)
        rated = checkpoint(
            dispatch_by_group_size(
                games.drop("block"), self.keys, self.replay, self._sweep
            )
        )
        final_ratings = team_ratings(self.with_gain(rated), self.keys).select(
            *self.keys, "team", "rating"
        )
        if standing is not None:
            unchanged_ratings = standing.join(
                final_ratings.hint("merge"), [*self.keys, "team"], "left_anti"
            )
            final_ratings = final_ratings.unionByName(unchanged_ratings).hint(
                "rebalance"
            )
        return rated, checkpoint(final_ratings)

    def _sweep(self, estimates: DataFrame) -> DataFrame:
        team_keys = [*self.keys, "team"]
        game_columns = [name for name in estimates.columns if name not in _RATINGS]
        numbered = number_games(
            stack_sides(estimates, game_columns, ["team", "elo_pre"]), team_keys
        )
        state = pivot_sides(numbered, game_columns, ["game_no", "elo_pre"])
        max_delta = float("inf")
        game_columns += both_sides("game_no")

        def replay_team_games(sides: DataFrame) -> DataFrame:
            team_exprs = [f"IF(side = '{side}', team, NULL)" for side in SIDES]
            return self._follow(sides, [*team_keys, CHUNK], team_exprs)

        while max_delta > _CONVERGENCE_TOLERANCE:
            sides = stack_sides(
                state, [*game_columns, *_RATINGS], ["team", "game_no", "elo_pre"]
            )
            # Each chunk starts from the previous sweep's pre-game rating for the preceding game.
            updated = apply_in_overlapping_chunks(
                sides, replay_team_games, overlap=1
            ).selectExpr(
                *game_columns,
                "side",
                "elo_pre AS guess",
                "IF(side = 'home', home_elo_pre, away_elo_pre) AS elo_pre",
            )
            state, max_delta = checkpoint_with_metric(
                pivot_sides(updated, game_columns, ["elo_pre", "guess"]),
                "max(greatest(abs(home_elo_pre - home_guess), abs(away_elo_pre - away_guess)))",
            )
            logger.info("The sweep moved ratings by up to %g", max_delta)
        return state.select(*estimates.columns)

    def _known_ratings(self, games: DataFrame) -> dict[str, str]:
        """Return SQL for each side's initial rating: the row's value, else the base rating."""
        return {
            name: f"nvl({name if name in games.columns else 'NULL'}, double({self.base}))"
            for name in _RATINGS
        }

    def _follow(
        self, games: DataFrame, keys: Sequence[str], team_exprs: Sequence[str]
    ) -> DataFrame:
        param_exprs = (
            f"double({param})" for param in (self.k, self.home_advantage, self.scale)
        )
        inputs = [
            *team_exprs,
            *self._known_ratings(games).values(),
            "home_win",
            *param_exprs,
        ]
        return fold_in_order(
            games, keys, GAME_ORDER, inputs, _compute_pregame_ratings, _RATINGS
        )


STANDARD_ELO = Elo()


def elo_ratings(
    games: DataFrame, elo: Elo = STANDARD_ELO, start: DataFrame | None = None
) -> DataFrame:
    """Add both sides' ``elo_pre``, ``home_expected`` and the home team's rating change.

    Pass ``start`` (the keys, ``team`` and ``rating``) to resume from earlier ratings.
    """
    games = games if start is None else elo.seeded(games, start)
    return elo.with_gain(dispatch_by_group_size(games, elo.keys, elo.replay, elo.relax))


def team_ratings(
    rated: DataFrame, keys: Sequence[str] = STANDARD_ELO.keys
) -> DataFrame:
    """Return each team's latest post-game rating, peak rating and mean opponent rating."""
    sides = stack_sides(
        rated.selectExpr("*", "-home_gain AS away_gain"),
        keep=[*keys, *GAME_ORDER],
        own=["team", "elo_pre", "gain"],
        opponent=["elo_pre"],
    )
    return sides.groupBy(*keys, "team").agg(
        *aliased_columns(
            games="count(*)",
            last_game_id="max(struct(game_date, game_id)).game_id",
            rating="max_by(elo_pre + gain, struct(game_date, game_id))",
            peak_rating="max(elo_pre + gain)",
            opponent_rating="avg(opponent_elo_pre)",
        )
    )


def power_rankings(games: DataFrame) -> DataFrame:
    """Rank each league's teams from 1 by latest rating, breaking near ties by team code."""
    teams = team_ratings(elo_ratings(games.select(*ELO_INPUTS))).drop("last_game_id")
    with_sort_key = teams.selectExpr("*", "-round(rating, 6) AS _deficit")
    leagues = OrderedGroups.of(with_sort_key, ["league_id"], ["_deficit", "team"])
    ranked = leagues.with_totals_before(_ahead="1")
    return ranked.rows.selectExpr(*teams.columns, "int(_ahead + 1) AS place")


def parameter_search(
    games: DataFrame,
    k_factors: Sequence[int] = (10, 20, 30, 40),
    home_advantages: Sequence[int] = (0, 35, 65, 100),
) -> DataFrame:
    """Grid-search the Elo parameters and return each league's log loss per combination.

    ``is_best`` marks the lowest loss, breaking ties by smallest ``k``, then ``home_advantage``.
    Each league and combination is an independent competition, so combinations run in parallel.
    """
    keys = ["league_id", "k", "home_advantage"]
    elo = Elo(k="k", home_advantage="home_advantage", keys=keys)

    def expand_param_grid(league_games: DataFrame) -> DataFrame:
        with_k = league_games.withColumn("k", F.explode(F.lit(list(k_factors))))
        return with_k.withColumn(
            "home_advantage", F.explode(F.lit(list(home_advantages)))
        )

    rated = dispatch_by_group_size(
        games.select(*ELO_INPUTS),
        ["league_id"],
        in_task=lambda league_games: elo.replay(expand_param_grid(league_games)),
        distributed=lambda league_games: elo.relax(expand_param_grid(league_games)),
    )
    loss = cross_entropy(elo.home_expected(), "home_win")
    losses = rated.groupBy(*keys).agg(
        *aliased_columns(games="count(*)", log_loss=F.avg(loss))
    )
    rank_window = over(["league_id"], ["round(log_loss, 9)", "k", "home_advantage"])
    return losses.selectExpr("*", f"row_number() {rank_window} = 1 AS is_best")


def _compute_pregame_ratings(
    batches: Iterator[tuple[pa.Array, ...]],
) -> Iterator[pa.Array]:
    """Yield pre-game ratings per batch. An unseen or null team uses the rating on its input row."""
    ratings: dict[str, float] = {}
    for batch in batches:
        home_pregame, away_pregame = [], []
        games = zip(*(array.to_numpy(zero_copy_only=False).tolist() for array in batch))
        for (
            is_group_start,
            home_team,
            away_team,
            home_elo,
            away_elo,
            home_win,
            k,
            advantage,
            scale,
        ) in games:
            if is_group_start:
                ratings = {}
            home_elo = ratings.get(home_team, home_elo)
            away_elo = ratings.get(away_team, away_elo)
            home_pregame.append(home_elo)
            away_pregame.append(away_elo)
            gain = k * (
                home_win - 1 / (1 + 10 ** ((away_elo - home_elo - advantage) / scale))
            )
            ratings[home_team], ratings[away_team] = home_elo + gain, away_elo - gain
            ratings.pop(None, None)
        columns = [
            pa.array(values, pa.float64()) for values in (home_pregame, away_pregame)
        ]
        yield pa.StructArray.from_arrays(columns, _RATINGS)
