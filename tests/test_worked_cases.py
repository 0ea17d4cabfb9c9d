"""Tests for market and league jobs against hand-computed results, including ties and nulls."""

from datetime import date, timedelta

import pytest

from chalkline.operators import betting, fixtures, forecasts, league, market, names
from tests.builders import (
    NOON,
    OPENING_DAY,
    make_bookmaker,
    make_df,
    make_play,
    make_results,
    table,
)
from tests.support import rows

EVENTS_SCHEMA = "event_id string, league_id bigint, commence_time timestamp"
TEAM_ABBR_SCHEMA = "home_team_abbr string, away_team_abbr string"


def hour(offset):
    return NOON + timedelta(hours=offset)


def make_odds_snapshot(snapshot_id, fetch_hour, *quotes, event="e", start=10):
    """Build an archived odds snapshot from (bookmaker, home price, away price) quotes.

    `fetch_hour` and `start` are offsets in hours from `NOON`.
    """
    return {
        "snapshot_id": snapshot_id,
        "event_id": event,
        "league_id": 1,
        "fetched_at": hour(fetch_hour),
        "commence_time": hour(start),
        "home_team": "Hosts",
        "away_team": "Guests",
        "bookmakers": [
            make_bookmaker(name, ("Guests", away_price), ("Hosts", home_price))
            for name, home_price, away_price in quotes
        ],
    }


def create_odds_events_df(spark, *snapshots):
    return table(spark, "odds_events", snapshots)


def hours_after_noon(column):
    return f"(unix_seconds({column}) - {int(NOON.timestamp())}) DIV 3600"


def approx_rows(*expected_rows):
    return [pytest.approx(row) for row in expected_rows]


def test_best_prices_breaks_ties_by_name_and_ignores_duplicate_bookmaker_entries(spark):
    tied = make_odds_snapshot(1, 0, ("b", 2.0, 1.5), ("a", 2.0, 1.6), ("Z", 1.2, 2.0))
    arbitrage = make_odds_snapshot(
        2, 1, ("a", 2.5, 1.5), ("b", 1.5, 2.0), ("c", 1.0, 9.0), ("c", 9.0, 9.0)
    )
    invalid = make_odds_snapshot(
        3, 2, (None, 3.0, 3.0), ("a", None, 3.0), ("b", float("nan"), 3.0)
    )
    result_df = market.best_prices(
        create_odds_events_df(spark, tied, tied, arbitrage, invalid)
    )
    columns = [
        "snapshot_id",
        "quotes",
        "home_bookmaker",
        "away_bookmaker",
        "implied_total",
    ]
    assert rows(result_df, *columns, "arbitrage") == [
        (1, 3, "a", "Z", 1.0, False),
        (2, 2, "a", "b", 0.9, True),
    ]


def test_skewed_event_is_spread_across_partitions_and_yields_each_offer_once(
    spark, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", False)
    fetch_hours = [*range(-1, 26), 3]
    snapshots_df = create_odds_events_df(
        spark,
        *(
            make_odds_snapshot(fetch_hour, fetch_hour, ("a", 2.0, 2.0))
            for fetch_hour in fetch_hours
        ),
    )
    base_forecast = {"event_id": "e", "issued_at": hour(0), "stated_prob": "0.6"}
    forecasts_df = table(
        spark,
        "forecasts",
        [base_forecast | {"forecast_id": n} for n in [*range(30), 7]],
    )
    offers_df = forecasts.forecast_offers(
        forecasts_df.repartition(2), snapshots_df.repartition(2)
    )
    expected = [
        (forecast_id, snapshot_id, "home")
        for forecast_id in range(30)
        for snapshot_id in range(25)
    ]
    assert rows(offers_df, "forecast_id", "snapshot_id", "side") == expected
    partition_counts_df = (
        offers_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    assert (
        max(row_count for _, row_count in partition_counts_df.collect())
        < len(expected) / 2
    )


def test_bookmaker_margins_groups_by_utc_month_and_interpolates_median(spark):
    hours_to_october = 22 * 24 + 12
    snapshots = [
        make_odds_snapshot(1, 0, ("a", 2.5, 2.5)),
        make_odds_snapshot(2, 1, ("a", 2.0, 2.0)),
        make_odds_snapshot(3, 2, ("a", 1.6, 1.6), event="f"),
        make_odds_snapshot(4, hours_to_october - 1, ("a", 1.25, 1.25)),
        make_odds_snapshot(5, hours_to_october, ("a", 1.6, 1.6)),
    ]
    result_df = market.bookmaker_margins(
        create_odds_events_df(spark, *snapshots, snapshots[0])
    )
    assert rows(result_df, "month_start") == [(date(2024, 9, 1),), (date(2024, 10, 1),)]
    assert rows(
        result_df, "quotes", "listed_events", "mean_overround", "median_overround"
    ) == approx_rows((1, 1, 0.25, 0.25), (4, 2, (-0.2 + 0 + 0.25 + 0.6) / 4, 0.125))


def test_market_line_closes_strictly_before_last_announced_start_time(spark):
    result_df = market.market_lines(
        create_odds_events_df(
            spark,
            make_odds_snapshot(2, 0, ("a", 4.0, 4 / 3)),
            make_odds_snapshot(1, 0, ("a", 2.0, 2.0), ("b", 1.25, 5.0)),
            make_odds_snapshot(3, 4, ("a", 2.0, 3.0)),
            make_odds_snapshot(4, 5, ("a", 1.01, 50.0)),
            make_odds_snapshot(5, 6, start=5),
            make_odds_snapshot(6, 11, ("a", 2.0, 2.0), event="only after its start"),
        )
    )
    columns = [
        "snapshots",
        "open_prob",
        "close_prob",
        "low_prob",
        "high_prob",
        "movement",
    ]
    assert rows(
        result_df.selectExpr(*columns, hours_after_noon("closed_at"))
    ) == approx_rows((3, 0.65, 0.6, 0.25, 0.65, -0.05, 4))


def test_price_history_ignores_missing_quote_and_starts_new_period_when_price_reverts(
    spark,
):
    initial_quote = ("a", 2.0, 2.0)
    changed_quote = ("a", 2.0, 1.9)
    polls = [
        (0, [initial_quote]),
        (1, []),
        (2, [initial_quote]),
        (3, [changed_quote]),
        (3, [initial_quote]),
    ]
    snapshots = [
        make_odds_snapshot(snapshot_id, fetch_hour, *quotes)
        for snapshot_id, (fetch_hour, quotes) in enumerate(polls)
    ]
    result_df = market.price_history(
        create_odds_events_df(spark, *snapshots, snapshots[0])
    )
    validity_exprs = map(hours_after_noon, ["valid_from", "valid_to"])
    assert rows(
        result_df.selectExpr("period_no", "away_price", *validity_exprs, "quotes")
    ) == [
        (1, 2.0, 0, 3, 2),
        (2, 1.9, 3, 3, 1),
        (3, 2.0, 3, None, 1),
    ]


def test_link_events_prefers_later_date_and_never_matches_swapped_teams(spark):
    games_df = make_results(spark, [("A", "B", 7), ("A", "B", -3)])
    duplicate_game_df = games_df.filter("game_id = 'g0001'").replace("g0001", "g0002")
    start_hours = {"same day": 0, "two candidates": 24, "night": 59, "too late": 60}
    events = [
        (event_id, 1, hour(start_hour), "A", "B")
        for event_id, start_hour in start_hours.items()
    ]
    events += [("swapped", 1, NOON, "B", "A"), ("unknown", 1, NOON, None, "B")]
    result_df = fixtures.link_events(
        make_df(spark, f"{EVENTS_SCHEMA}, {TEAM_ABBR_SCHEMA}", events),
        games_df.union(duplicate_game_df),
    )
    assert dict(rows(result_df, "event_id", "game_id")) == {
        "same day": "g0000",
        "two candidates": "g0001",
        "night": "g0001",
        **dict.fromkeys(["too late", "swapped", "unknown"]),
    }


def test_edge_backtest_bets_larger_edge_at_last_valid_price_and_refunds_ties(spark):
    margins = {"won": -3, "lost": -3, "tied": 0, "unsettled": None, "no edge": 7}
    links_df = make_df(
        spark,
        f"{EVENTS_SCHEMA}, game_id string, game_date date, home_margin int, home_win_prob double",
        [
            (event_id, 1, hour(10), "g", OPENING_DAY, margin, 0.5)
            for event_id, margin in margins.items()
        ],
    )
    snapshots_df = create_odds_events_df(
        spark,
        make_odds_snapshot(1, 5, ("a", 9.0, 1.1), event="won"),
        make_odds_snapshot(2, 5, ("a", 1.5, 3.0), event="won"),
        make_odds_snapshot(3, 6, ("a", 1.0, 9.0), event="won"),
        make_odds_snapshot(4, 10, ("a", 9.0, 1.1), event="won"),
        *(
            make_odds_snapshot(5, 0, ("a", 2.5, 2.5), event=event_id)
            for event_id in ("lost", "tied", "unsettled")
        ),
        make_odds_snapshot(6, 0, ("a", 2.0, 2.0), event="no edge"),
    )
    result_df = betting.edge_backtest(links_df, snapshots_df)
    assert rows(
        result_df, "event_id", "side", "decimal_odds", "edge", "profit"
    ) == approx_rows(
        ("lost", "home", 2.5, 0.1, -1),
        ("tied", "home", 2.5, 0.1, 0),
        ("won", "away", 3, 1 / 6, 2),
    )


def test_drawdown_peak_starts_at_zero_and_returns_by_edge_are_cumulative(spark):
    game_dates = [OPENING_DAY + timedelta(days=offset) for offset in (0, 1, 1, 2)]
    bet_rows = zip(game_dates, [0.01, 0.12, 0.04, 0.1], [-1.0, 4.0, -1.0, -1.0])
    bets_df = make_df(spark, "game_date date, edge double, profit double", bet_rows)
    columns = [
        "total_bets",
        "total_profit",
        "return_per_bet",
        "peak",
        "drawdown",
        "max_drawdown",
    ]
    assert rows(betting.drawdown(bets_df), *columns) == approx_rows(
        (1, -1, -1, 0, 1, 1), (3, 2, 2 / 3, 2, 0, 1), (4, 1, 0.25, 2, 1, 1)
    )
    returns_df = betting.returns_by_edge(bets_df)
    assert rows(returns_df) == approx_rows((0, 4, 1, 0.25, 1.25), (0.1, 2, 3, 1.5, 2.5))


def test_closing_line_value_counts_movement_towards_model_in_either_direction(spark):
    predictions = [(event_id, "g", 2024, 0.6) for event_id in "abcd"] + [
        ("unlinked", None, None, None)
    ]
    schema = "event_id string, game_id string, season int, home_win_prob double"
    links_df = make_df(spark, schema, predictions)
    line_movements = [
        ("a", 0.5, 0.04),
        ("b", 0.7, -0.06),
        ("c", 0.5, -0.02),
        ("d", 0.6, 0.3),
    ]
    lines_df = make_df(
        spark, "event_id string, open_prob double, movement double", line_movements
    )
    assert rows(betting.closing_line_value(links_df, lines_df)) == approx_rows(
        (2024, 4, 2, 1, 0.02)
    )


def test_infer_codes_requires_majority_that_differs_from_lookup_table(spark):
    games_df = make_results(spark, [("A", code, 1) for code in "B-B-C-D-E-F"]).filter(
        "away_team != '-'"
    )
    away_teams = [(None, "Bees")] * 3 + [(None, "Split")] * 2 + [("F", "Effs")]
    events = [
        ("e", 1, hour(48 * i), "A", *away_team, "As")
        for i, away_team in enumerate(away_teams)
    ]
    events_df = make_df(
        spark,
        f"{EVENTS_SCHEMA}, {TEAM_ABBR_SCHEMA}, away_team string, home_team string",
        events,
    )
    assert rows(names.infer_codes(events_df, games_df)) == [
        (1, "Bees", None, "B", 2, 3)
    ]


def test_tie_ends_win_streak_and_tied_teams_share_rank(spark):
    game_results = [
        ("A", "B", 3),
        ("C", "A", -3),
        ("A", "D", 0),
        ("A", "D", 9),
        ("A", "E", 1),
    ]
    games_df = make_results(spark, game_results).selectExpr(
        "* EXCEPT (home_margin)",
        "IF(away_team = 'E', NULL, home_margin) AS home_margin",
    )
    columns = [
        "team",
        "wins",
        "losses",
        "ties",
        "points_for",
        "points_against",
        "win_share",
    ]
    assert rows(
        league.league_standings(games_df), *columns, "longest_win_run", "place"
    ) == [
        ("A", 3, 0, 1, 92, 77, 0.875, 2, 1),
        ("B", 0, 1, 0, 20, 23, 0.0, 0, 3),
        ("C", 0, 1, 0, 17, 20, 0.0, 0, 3),
        ("D", 0, 1, 1, 40, 49, 0.25, 0, 2),
    ]


def test_head_to_head_uses_current_home_team_perspective(spark):
    games_df = make_results(
        spark, [("A", "B", 6), ("B", "A", 0), ("A", "C", 1), ("B", "A", 30)]
    )
    assert rows(league.head_to_head(games_df)) == [
        ("g0000", 0, 0, 0, None, None),
        ("g0001", 1, 0, 1, -6.0, OPENING_DAY),
        ("g0002", 0, 0, 0, None, None),
        ("g0003", 2, 0, 1, -3.0, OPENING_DAY + timedelta(days=1)),
    ]


def test_drive_spans_stoppages_and_takes_outcome_from_last_play(spark):
    plays = [
        make_play(play_id=1, yards_gained=5.0, epa=0.5, interception=1),
        make_play(play_id=2, posteam=None),
        make_play(play_id=3, posteam="b"),
        make_play(play_id=4, play_type="no_play", epa=float("nan")),
        *[make_play(play_id=5, play_type="punt", epa=-1.0)] * 2,
        make_play(play_id=7, posteam="B", fumble_lost=1, touchdown=1),
        make_play(play_id=9, yards_gained=80.0, touchdown=1),
    ]
    assert rows(
        league.drive_summaries(table(spark, "plays", plays)).drop("game_id")
    ) == [
        (1, "A", 1, 5, 2, 5.0, -0.5, "punt"),
        (2, "B", 7, 7, 1, 0.0, 0.0, "turnover"),
        (3, "A", 9, 9, 1, 80.0, 0.0, "touchdown"),
    ]


def test_passer_form_weights_prior_dropbacks_equally_across_games(spark):
    epa_by_game = {"g1": [1.0, 2.0, None], "g2": [6.0], "g3": [float("nan")]}
    plays = [
        make_play(
            game_id=game_id,
            passer_id=7,
            pass_attempt=1,
            epa=epa,
            interception=int(epa is None),
        )
        for game_id, epa_values in epa_by_game.items()
        for epa in epa_values
    ]
    plays += [
        make_play(passer_id=7, pass_attempt=0, epa=9.0),
        make_play(pass_attempt=1, epa=9.0),
    ]
    result_df = league.passer_form(table(spark, "plays", plays)).drop(
        "passer_id", "game_date"
    )
    assert rows(result_df) == [
        ("g1", 3, 1, 1.5, 0, None),
        ("g2", 1, 0, 6.0, 3, 1.5),
        ("g3", 1, 0, None, 4, 3.0),
    ]
