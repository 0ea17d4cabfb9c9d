"""Reports on teams, players and leagues."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chalkline.models import strengths
from chalkline.operators import components, elo, games, league
from chalkline.plans.dataset import Dataset


def team_season_offense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yards and points per game, scoring efficiency and EPA per play by team and season."""
    return league.team_season_offense(Dataset(spark, data_dir).plays)


def team_defense_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's per-game defensive stats and pre-game defensive form."""
    totals = games.game_totals(Dataset(spark, data_dir).plays, league.DEFENSE_SUM_EXPRS)
    return league.team_defense_form(totals)


def passer_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each passer's efficiency per game and over their prior games."""
    return league.passer_form(Dataset(spark, data_dir).plays)


def drive_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each game's plays into drives and report the outcome of each drive."""
    return league.drive_summaries(Dataset(spark, data_dir).plays)


def league_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute standings per league and season, with records, points, win streaks and ranks."""
    return league.league_standings(Dataset(spark, data_dir).games)


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the two teams' head-to-head record before each game."""
    return league.head_to_head(Dataset(spark, data_dir).games)


def home_and_rest_advantage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare observed home advantage with the Elo expectation, by season and rest advantage."""
    return league.home_and_rest_advantage(Dataset(spark, data_dir).games)


def elo_power_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each league's teams by latest Elo rating, with peak rating and strength of schedule."""
    return elo.power_rankings(Dataset(spark, data_dir).games)


def elo_parameter_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the Elo K-factor and home advantage that best predict each league's results."""
    return elo.parameter_search(Dataset(spark, data_dir).games)


def opponent_adjusted_epa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's offensive and defensive EPA, adjusted for opponent strength."""
    return strengths.opponent_adjusted_epa(Dataset(spark, data_dir).box_scores)


def paired_strengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ratings jointly on a full season's results, as an order-independent check on Elo."""
    return strengths.paired_strengths(Dataset(spark, data_dir).games)


def schedule_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the schedule graph's connected components, within which team ratings are comparable."""
    return components.schedule_components(Dataset(spark, data_dir).games)
