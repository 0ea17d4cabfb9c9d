"""Backtest the model's betting returns and benchmark it against the market."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chalkline.functions.scoring import cross_entropy, squared_error
from chalkline.functions.values import FLOAT_TOLERANCE, aliased_columns
from chalkline.operators.fixtures import flatten_odds
from chalkline.operators.market import closing_lines
from chalkline.operators.ordered import over
from chalkline.operators.predictions import with_edges
from chalkline.schemas import SNAPSHOT_ORDER, both_sides


def edge_backtest(linked_events: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Simulate a one-unit bet per settled event on the side with the larger edge, if positive.

    Bets use the last valid pre-game odds, and a tie returns the stake. ``linked_events`` holds
    events linked to games and must include ``home_win_prob``.
    """
    odds_columns = both_sides("decimal_odds")
    valid_odds = flatten_odds(snapshots).filter(
        "home_decimal_odds > 1 AND away_decimal_odds > 1"
    )
    settled_odds = valid_odds.select("event_id", *SNAPSHOT_ORDER, *odds_columns).join(
        linked_events.filter("home_margin IS NOT NULL"), "event_id"
    )
    bet_keys = ["event_id", "league_id", "game_id", "game_date"]
    closing_odds = (
        settled_odds.filter("fetched_at < commence_time")
        .groupBy(*bet_keys, "home_margin", "home_win_prob")
        .agg(F.max_by(F.struct(*odds_columns), F.struct(*SNAPSHOT_ORDER)).alias("odds"))
        .selectExpr("*", "odds.*", "1 - home_win_prob AS away_win_prob")
    )
    candidate_bets = with_edges(closing_odds).selectExpr(
        *bet_keys,
        "IF(home_edge >= away_edge, 'home', 'away') AS side",
        "IF(side = 'home', home_decimal_odds, away_decimal_odds) AS decimal_odds",
        "greatest(home_edge, away_edge) AS edge",
        """CASE WHEN home_margin = 0 THEN 0
                WHEN (home_margin > 0) = (side = 'home') THEN decimal_odds - 1
                ELSE -1 END AS profit""",
    )
    return candidate_bets.filter("edge > 0")


def drawdown(bets: DataFrame) -> DataFrame:
    """Compute cumulative profit and drawdown by date.

    The unpartitioned windows process only one row per date.
    """
    cumulative_window = over([], ["game_date"], "ROWS UNBOUNDED PRECEDING")
    daily = bets.groupBy("game_date").agg(
        *aliased_columns(bets="count(*)", profit="sum(profit)")
    )
    totals = daily.selectExpr(
        "*",
        f"sum(bets) {cumulative_window} AS total_bets",
        f"sum(profit) {cumulative_window} AS total_profit",
    )
    peaks = totals.selectExpr(
        "*",
        "total_profit / total_bets AS return_per_bet",
        f"greatest(max(total_profit) {cumulative_window}, 0) AS peak",
    )
    return peaks.selectExpr(
        "*",
        "peak - total_profit AS drawdown",
        f"max(peak - total_profit) {cumulative_window} AS max_drawdown",
    )


def returns_by_edge(bets: DataFrame, num_bins: int = 20) -> DataFrame:
    """Compute the return per bet and its standard error at each minimum edge threshold.

    The thresholds are the lower bounds of the non-empty edge bins of width ``1 / num_bins``.
    """
    binned = bets.groupBy(
        *aliased_columns(min_edge=f"floor(edge * {num_bins}) / {num_bins}")
    ).agg(
        *aliased_columns(
            bets="count(*)", profit="sum(profit)", squares="sum(profit * profit)"
        )
    )
    cumulative_window = over([], ["min_edge DESC"])
    cumulative_sums = (
        f"sum({name}) {cumulative_window} AS {name}"
        for name in ("bets", "profit", "squares")
    )
    variance = "try_divide(greatest(squares - profit * profit / bets, 0), bets - 1)"
    return binned.selectExpr("min_edge", *cumulative_sums).selectExpr(
        "* EXCEPT (squares)",
        "profit / bets AS return_per_bet",
        f"sqrt({variance} / bets) AS standard_error",
    )


def closing_line_value(linked_events: DataFrame, lines: DataFrame) -> DataFrame:
    """Summarise open-to-close line movement towards the model's prediction, per season.

    Lines tend to move towards an informative model, and this takes far fewer games to detect than
    a profit. ``linked_events`` holds events linked to games and must include ``home_win_prob``.
    """
    line_movements = (
        linked_events.filter("game_id IS NOT NULL")
        .join(lines, "event_id")
        .selectExpr(
            "season", "sign(home_win_prob - open_prob) * movement AS towards_model"
        )
    )
    return line_movements.groupBy("season").agg(
        *aliased_columns(
            events="count(*)",
            moved_towards=f"count_if(towards_model > {FLOAT_TOLERANCE})",
            moved_away=f"count_if(towards_model < -{FLOAT_TOLERANCE})",
            mean_movement="avg(towards_model)",
        )
    )


def model_versus_market(linked_events: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute Brier score and log loss per season for the model, Elo baseline and closing line.

    ``linked_events`` holds events linked to games and must include ``home_win_prob`` and
    ``home_expected``.
    """
    settled = linked_events.filter("home_margin IS NOT NULL")
    games = closing_lines(
        settled, lines, "season", "home_win", "home_win_prob", "home_expected"
    )
    predictions = games.selectExpr(
        "season",
        "home_win",
        """stack(3, 'model', home_win_prob, 'elo', home_expected, 'market', market_prob)
           AS (predictor, probability)""",
    )
    return predictions.groupBy("season", "predictor").agg(
        *aliased_columns(
            games="count(*)",
            brier=F.avg(squared_error("probability", "home_win")),
            log_loss=F.avg(cross_entropy("probability", "home_win")),
        )
    )
