"""Compare win probabilities with market odds and build the published edge report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from chalkline.functions.display import edge_class, format_percent, to_percent
from chalkline.functions.odds import betting_edge
from chalkline.functions.scoring import confidence, predicted_winner
from chalkline.functions.values import aliased_columns
from chalkline.operators.fixtures import with_implied_probabilities, with_us_odds
from chalkline.operators.serving import matchup_features
from chalkline.schemas import SIDES, both_sides


def win_probabilities(games: DataFrame, home_win_prob: Column) -> DataFrame:
    """Add both sides' ``win_prob`` from any model's home win probability expression."""
    scored = games.withColumn("home_win_prob", home_win_prob)
    return scored.selectExpr("*", "1 - home_win_prob AS away_win_prob")


def with_edges(scored: DataFrame) -> DataFrame:
    """Add both sides' ``implied_prob`` and ``edge``; the margin can make both edges negative."""
    return with_implied_probabilities(scored).withColumns(
        {
            f"{side}_edge": betting_edge(f"{side}_win_prob", f"{side}_implied_prob")
            for side in SIDES
        }
    )


def predict_matchups(
    fixtures: DataFrame, profiles: DataFrame, home_win_prob: Column
) -> DataFrame:
    """Add features, probabilities and edges, keeping rows with unknown teams or missing odds."""
    return with_edges(
        win_probabilities(matchup_features(fixtures, profiles), home_win_prob)
    )


def prediction_summary(predictions: DataFrame) -> DataFrame:
    """Select each event's teams, win probabilities and edges."""
    return predictions.select("event_id", *both_sides("team", "win_prob", "edge"))


def with_predicted_winner(predictions: DataFrame) -> DataFrame:
    """Add the favoured team and the model's confidence in it."""
    return predictions.withColumns(
        {
            "predicted_winner": predicted_winner(
                "home_win_prob", "home_team", "away_team"
            ),
            "confidence": confidence("home_win_prob"),
        }
    )


def edge_report(predictions: DataFrame, *extra_cols: str) -> DataFrame:
    """Format predictions for display with US odds, percentages and a colour class per edge."""
    percent_cols = {
        name: format_percent(to_percent(name))
        for name in both_sides("win_prob", "edge")
    }
    class_cols = {f"{name}_class": edge_class(name) for name in both_sides("edge")}
    return with_us_odds(predictions).select(
        "event_id",
        "league_id",
        *both_sides("team", "us_odds"),
        *aliased_columns(**percent_cols, **class_cols),
        *extra_cols,
    )
