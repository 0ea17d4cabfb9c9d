"""Flatten the feed's nested events into fixtures with team codes and odds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chalkline.functions.odds import implied_probability, outcome_price, us_odds
from chalkline.functions.values import aliased_columns, utc_date
from chalkline.operators.skew import join_group_aggregate
from chalkline.schemas import FIXTURES, SIDES, SNAPSHOT_ORDER, both_sides


def flatten_odds(events: DataFrame) -> DataFrame:
    """Replace ``bookmakers`` with each side's odds from the first bookmaker's first market."""
    outcomes = F.expr("get(get(bookmakers, 0).markets, 0).outcomes")
    prices = {
        f"{side}_decimal_odds": outcome_price(outcomes, f"{side}_team")
        for side in SIDES
    }
    return events.withColumns(prices).drop("bookmakers")


def map_team_names(events: DataFrame, teams: DataFrame) -> DataFrame:
    """Look up both sides' ``team_abbr`` by league and exact name. Unmatched names yield null."""
    for side in SIDES:
        team_lookup = teams.selectExpr(
            "league_id", f"team_name AS {side}_team", f"team AS {side}_team_abbr"
        )
        events = events.join(team_lookup, ["league_id", f"{side}_team"], "left")
    return events


def with_implied_probabilities(fixtures: DataFrame) -> DataFrame:
    """Add both sides' ``implied_prob``."""
    return fixtures.withColumns(
        {
            f"{side}_implied_prob": implied_probability(f"{side}_decimal_odds")
            for side in SIDES
        }
    )


def with_us_odds(fixtures: DataFrame) -> DataFrame:
    """Add both sides' ``us_odds``."""
    return fixtures.withColumns(
        {f"{side}_us_odds": us_odds(f"{side}_decimal_odds") for side in SIDES}
    )


def upcoming_fixtures(
    listings: DataFrame, teams: DataFrame, per: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate flattened listings by event, keeping the first listing in the latest response.

    ``per`` adds columns, such as the response ID, to the deduplication key.
    """
    listing_fields = ", ".join(
        ["league_id", "commence_time", *both_sides("team", "decimal_odds")]
    )
    latest = listings.groupBy(*per, "event_id").agg(
        *aliased_columns(
            listing=f"max_by(struct({listing_fields}), struct(fetched_at, response_id, -place))"
        )
    )
    return map_team_names(latest.select("*", "listing.*"), teams).select(
        *per, *FIXTURES
    )


def feed_health(parsed_responses: DataFrame) -> DataFrame:
    """Return each response's ``verdict`` and its counts of listed, incomplete and priced events."""

    def is_complete(event: Column) -> Column:
        return F.concat(event["id"], event["home_team"], event["away_team"]).isNotNull()

    def has_valid_odds(event: Column) -> Column:
        outcomes = F.get(F.get(event["bookmakers"], 0)["markets"], 0)["outcomes"]
        home_valid, away_valid = (
            outcome_price(outcomes, event[f"{side}_team"]) > 1 for side in SIDES
        )
        return home_valid & away_valid

    events = F.coalesce("events", F.array())
    with_counts = parsed_responses.select(
        "*",
        *aliased_columns(listed=F.size(events), complete=F.filter(events, is_complete)),
    )
    return with_counts.select(
        "response_id",
        "league_id",
        "verdict",
        "listed",
        *aliased_columns(
            incomplete="listed - size(complete)",
            priced=F.size(F.filter("complete", has_valid_odds)),
        ),
    )


def snapshot_prices(snapshots: DataFrame) -> DataFrame:
    """Deduplicate archived snapshots, flattening their odds before the shuffle."""
    return flatten_odds(snapshots).distinct()


def flatten_archive(snapshots: DataFrame, teams: DataFrame) -> DataFrame:
    """Return archived snapshots with team codes, decimal and US odds, and implied probabilities."""
    enriched = with_us_odds(
        with_implied_probabilities(map_team_names(snapshot_prices(snapshots), teams))
    )
    return enriched.select(
        "snapshot_id",
        "event_id",
        "league_id",
        "fetched_at",
        "commence_time",
        *both_sides("team_abbr", "decimal_odds", "implied_prob", "us_odds"),
    )


def latest_events(snapshots: DataFrame) -> DataFrame:
    """Return each event's league, start time and team names from its latest snapshot."""
    event_struct = "struct(league_id, commence_time, home_team, away_team)"
    latest = snapshots.groupBy("event_id").agg(
        *aliased_columns(
            snapshot=f"max_by({event_struct}, struct({', '.join(SNAPSHOT_ORDER)}))"
        )
    )
    return latest.select("event_id", "snapshot.*")


def link_events(events: DataFrame, games: DataFrame, *keep: str) -> DataFrame:
    """Match events with team codes to played games. The feed and the plays have no common ID.

    A game matches if it has the same league, home team and away team, and is dated on the event's
    UTC start date or, for a night game, the day before. Games are exploded to both candidate dates
    and reduced to the best match per join key first, so the join never duplicates events. ``keep``
    lists additional game columns to include.
    """
    game_columns = ["game_id", "season", "game_date", "home_margin", "home_win", *keep]
    join_keys = ["league_id", *both_sides("team_abbr"), "start_date"]
    candidates = games.selectExpr(
        "league_id",
        *(f"{side}_team AS {side}_team_abbr" for side in SIDES),
        *game_columns,
        "posexplode(array(game_date, game_date + 1)) AS (days_early, start_date)",
    )
    best_matches = candidates.groupBy(*join_keys).agg(
        *aliased_columns(
            game=f"min_by(struct({', '.join(game_columns)}), struct(days_early, game_id))"
        )
    )
    with_start_date = events.withColumn("start_date", utc_date("commence_time"))
    linked_events = join_group_aggregate(
        with_start_date, best_matches, join_keys, "left"
    )
    return linked_events.select("event_id", "league_id", "commence_time", "game.*")
