"""Tests for scalar column expressions."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from chalkline.functions import display, odds, plays, scoring, values
from chalkline.operators.predictions import edge_report, with_edges
from tests.builders import make_df

NAN = float("nan")

# A published weekly report: decimal odds, home win %, US odds and edge %. Pairs are home, away.
PUBLISHED_WEEK = [
    (4.70, 1.21, 38.4, "+370", "-476", 17.1, -21.1),
    (3.95, 1.27, 12.3, "+295", "-370", -13.0, 9.0),
    (8.00, 1.09, 46.1, "+700", "-1111", 33.6, -37.8),
    (1.80, 2.05, 65.3, "-125", "+105", 9.8, -14.1),
    (1.52, 2.60, 85.6, "-192", "+160", 19.8, -24.0),
    (1.26, 4.00, 71.3, "-385", "+300", -8.1, 3.7),
    (3.95, 1.27, 8.6, "+295", "-370", -16.7, 12.7),
    (2.50, 1.56, 39.3, "+150", "-179", -0.7, -3.4),
    (3.25, 1.36, 47.5, "+225", "-278", 16.8, -21.1),
    (3.35, 1.34, 58.5, "+235", "-294", 28.6, -33.1),
    (7.75, 1.10, 29.9, "+675", "-1000", 17.0, -20.8),
    (2.24, 1.68, 37.2, "+124", "-147", -7.4, 3.3),
    (1.93, 1.89, 32.3, "-108", "-112", -19.5, 14.8),
    (1.89, 1.93, 75.4, "-112", "-108", 22.5, -27.2),
    (1.62, 2.36, 91.0, "-161", "+136", 29.3, -33.4),
    (4.60, 1.21, 97.1, "+360", "-476", 75.3, -79.7),
]


def assert_cases(spark, column_fn, data_type, cases):
    actual = (
        make_df(spark, f"x {data_type}", [(value,) for value in cases])
        .select(column_fn("x"))
        .collect()
    )
    assert dict(zip(cases, (value for (value,) in actual))) == cases


def test_play_flags_are_never_null(spark):
    assert_cases(
        spark, plays.is_play, "string", {"pass": True, "no_play": False, None: False}
    )
    assert_cases(
        spark,
        plays.is_success,
        "double",
        {0.1: True, 0.0: False, NAN: False, None: False},
    )
    flags = make_df(spark, "a int, b int", [(1, 1), (None, 2), (0, None), (None, None)])
    actual = flags.select(plays.is_turnover("a", "b")).collect()
    assert [flag for (flag,) in actual] == [True, True, False, False]


def test_us_odds_round_half_to_even(spark):
    cases = {2.0: "+100", 2.125: "+112", 2.375: "+138", 1.5: "-200", 1.001: "-100000"}
    assert_cases(
        spark,
        odds.us_odds,
        "double",
        cases | dict.fromkeys([1.0, 0.5, -3.0, NAN, None]),
    )


def test_implied_probability_requires_positive_price(spark):
    cases = {2.0: 0.5, 0.5: 2.0} | dict.fromkeys([0.0, -1.0, NAN, None])
    assert_cases(spark, odds.implied_probability, "double", cases)


def test_outcome_price_returns_first_exact_match_even_if_price_is_null(spark):
    prices = [("A", 1.5), (None, 4.0), ("H", 2.7), ("H", 9.0), ("N", None), ("N", 3.0)]
    outcomes = F.array(
        *(F.struct(F.lit(n).alias("name"), F.lit(p).alias("price")) for n, p in prices)
    )
    cases = {"H": 2.7, "h": None, "N": None, None: None}
    assert_cases(
        spark, lambda name: odds.outcome_price(outcomes, name), "string", cases
    )


def test_format_percent_matches_python_formatting(spark):
    percents = [i / 100 for i in range(-3000, 3001)] + [12345.25]
    cases = {percent: f"{percent:.1f}%" for percent in percents}
    assert (cases[12.25], cases[0.15], cases[-0.04]) == ("12.2%", "0.1%", "-0.0%")
    assert_cases(spark, display.format_percent, "double", cases | {None: None})


def test_display_helpers_handle_null_and_invalid_values(spark):
    assert_cases(
        spark, display.to_percent, "string", {"0.25": 25.0, "n/a": None, "NaN": None}
    )
    classes = {
        1e-9: "positive",
        -1e-9: "negative",
        0.0: "none",
        NAN: "none",
        None: "none",
    }
    assert_cases(spark, display.edge_class, "double", classes)
    assert_cases(
        spark, display.html_text, "string", {"<b>&\n": "&lt;b&gt;&amp;&#10;", None: ""}
    )


def test_default_if_falsy_replaces_zero_and_null(spark):
    assert_cases(
        spark, lambda x: values.default_if_falsy(x, 7), "int", {None: 7, 0: 7, 4: 4}
    )


def test_parse_probability_accepts_only_decimals_between_zero_and_one(spark):
    invalid_values = [
        "61%",
        "0,55",
        "nan",
        "57.3",
        "-0.1",
        "0.5d",
        "0x1p-1",
        "0.5\n",
        "",
        None,
    ]
    cases = {" 0.5 ": 0.5, "1": 1.0, ".25": 0.25, "6.1e-1": 0.61} | dict.fromkeys(
        invalid_values
    )
    assert_cases(spark, values.parse_probability, "string", cases)


def test_timestamps_and_utc_dates_ignore_session_time_zone(spark):
    epoch_seconds = {
        "1970-01-02T00:00:00Z": 86_400,
        "1970-01-02T02:00:00+02:00": 86_400,
        "1970-01-02T00:00": 86_400,
        "1970-01-02T00:00:01.250Z": 86_401,
    } | dict.fromkeys(["TBD", "2025", "2025-02-30T00:00:00Z", "now", None])
    assert_cases(
        spark,
        lambda x: F.unix_seconds(values.parse_timestamp(x)),
        "string",
        epoch_seconds,
    )
    utc_dates = {
        "2025-01-01T01:00Z": date(2025, 1, 1),
        "1969-12-31T23:59Z": date(1969, 12, 31),
    }
    assert_cases(
        spark, lambda x: values.utc_date(values.parse_timestamp(x)), "string", utc_dates
    )


def test_cross_entropy_is_finite_at_zero_probability_and_propagates_null(spark):
    cases = {0.0: pytest.approx(16.118096), 0.5: pytest.approx(0.6931472), None: None}
    assert_cases(spark, lambda x: scoring.cross_entropy(x, F.lit(1)), "double", cases)


def test_even_probability_gives_null_winner_and_zero_confidence(spark):
    winners = {0.75: "H", 0.25: "A", 0.5: None}
    assert_cases(
        spark,
        lambda x: scoring.predicted_winner(x, F.lit("H"), F.lit("A")),
        "double",
        winners,
    )
    assert_cases(
        spark, scoring.confidence, "double", {0.75: 0.5, 0.25: 0.5, 0.5: 0.0, 1.0: 1.0}
    )


def test_edge_report_reproduces_published_week(spark):
    schema = "event_id int, home_decimal_odds double, away_decimal_odds double, percent double"
    odds_df = make_df(
        spark, schema, [(n, *game[:3]) for n, game in enumerate(PUBLISHED_WEEK)]
    )
    scored_df = odds_df.selectExpr(
        "*",
        "1L AS league_id",
        "'H' AS home_team",
        "'A' AS away_team",
        "percent / 100 AS home_win_prob",
        "1 - percent / 100 AS away_win_prob",
    )
    for row, game in zip(
        edge_report(with_edges(scored_df)).collect(), PUBLISHED_WEEK, strict=True
    ):
        assert (row.home_win_prob, row.home_us_odds, row.away_us_odds) == (
            f"{game[2]}%",
            *game[3:5],
        )
        for side, edge in zip(("home", "away"), game[5:]):
            assert float(row[f"{side}_edge"][:-1]) == pytest.approx(edge, abs=0.1001)
            assert row[f"{side}_edge_class"] == ("positive" if edge > 0 else "negative")
