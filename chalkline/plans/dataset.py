"""Input tables from a data directory, and the derived tables shared by multiple jobs."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from chalkline.models.network import Network, dense_forward, get_network
from chalkline.operators.features import (
    pivot_pregame_team_features,
    build_pregame_team_features,
)
from chalkline.operators.fixtures import (
    flatten_odds,
    latest_events,
    link_events,
    map_team_names,
    upcoming_fixtures,
)
from chalkline.operators.games import box_scores, game_results
from chalkline.operators.predictions import predict_matchups, win_probabilities
from chalkline.operators.serving import matchup_features, serving_profiles
from chalkline.operators.skew import repartition_for_parallelism
from chalkline.operators.splits import training_matrix
from chalkline.schemas import FEATURE_INPUTS
from chalkline.sources import odds_feed
from chalkline.sources.tables import read_table


@dataclass
class Dataset:
    """Lazily builds each table on first access and reuses it for the rest of the job."""

    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        """Read an input table by name."""
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def plays(self) -> DataFrame:
        """The play-by-play table."""
        return read_table(self.spark, self.data_dir, "plays", required=FEATURE_INPUTS)

    @cached_property
    def teams(self) -> DataFrame:
        """Lookup table from odds feed team names to team codes."""
        return self.table("teams")

    @cached_property
    def snapshots(self) -> DataFrame:
        """Archived odds feed snapshots."""
        return self.table("odds_events")

    @cached_property
    def responses(self) -> DataFrame:
        """Raw odds feed responses."""
        return repartition_for_parallelism(self.table("odds_responses"), "response_id")

    @cached_property
    def network(self) -> Network:
        """The currently active saved model."""
        return get_network(self.table("saved_models"))

    @cached_property
    def games(self) -> DataFrame:
        """The result of every regular-season game."""
        return game_results(self.plays)

    @cached_property
    def box_scores(self) -> DataFrame:
        """Game results with home and away team stats."""
        return box_scores(self.plays)

    @cached_property
    def history(self) -> DataFrame:
        """Every team's form, rest and rating before each of its games."""
        return build_pregame_team_features(self.box_scores)

    @cached_property
    def features(self) -> DataFrame:
        """The per-game feature table."""
        return pivot_pregame_team_features(self.history)

    @cached_property
    def matrix(self) -> DataFrame:
        """Model features, label and chronological split per game."""
        return training_matrix(self.features)

    @cached_property
    def scored_matrix(self) -> DataFrame:
        """The training matrix with the saved model's win probabilities."""
        return win_probabilities(self.matrix, dense_forward(self.network))

    @cached_property
    def profiles(self) -> DataFrame:
        """The serving profile of each team."""
        return serving_profiles(self.history)

    @cached_property
    def listings(self) -> DataFrame:
        """All listings parsed from the raw feed responses, with odds and any validation error."""
        return flatten_odds(odds_feed.validate_listings(self.responses))

    @cached_property
    def fixtures(self) -> DataFrame:
        """The upcoming games."""
        return upcoming_fixtures(
            odds_feed.get_accepted_listings(self.listings), self.teams
        )

    @cached_property
    def matchups(self) -> DataFrame:
        """The upcoming games with their model features."""
        return matchup_features(self.fixtures, self.profiles)

    @cached_property
    def predictions(self) -> DataFrame:
        """The upcoming games with the saved model's probabilities and edges."""
        return predict_matchups(
            self.fixtures, self.profiles, dense_forward(self.network)
        )

    @cached_property
    def events(self) -> DataFrame:
        """The latest snapshot of each archived event, with team codes."""
        return map_team_names(latest_events(self.snapshots), self.teams)

    @cached_property
    def links(self) -> DataFrame:
        """Each archived event matched to its completed game, if any."""
        return link_events(self.events, self.games)
