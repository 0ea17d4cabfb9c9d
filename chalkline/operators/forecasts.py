"""Compare external forecasts with market odds and evaluate them against game results."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chalkline.functions.scoring import cross_entropy, squared_error
from chalkline.functions.values import (
    FLOAT_TOLERANCE,
    aliased_columns,
    parse_probability,
    utc_date,
)
from chalkline.operators import metrics
from chalkline.operators.fixtures import flatten_odds, with_implied_probabilities
from chalkline.operators.ordered import as_of_join
from chalkline.operators.sides import stack_sides
from chalkline.schemas import SNAPSHOT_ORDER, both_sides

OFFER_SALT_BUCKETS = 3


def parse_probabilities(forecasts: DataFrame) -> DataFrame:
    """Replace the raw ``stated_prob`` with ``home_prob``, null if it is not a plain probability."""
    return forecasts.withColumn("home_prob", parse_probability("stated_prob")).drop(
        "stated_prob"
    )


def forecast_edges(forecasts: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Compute each forecast's edges in percentage points, using the odds as of its issue time."""
    parsed_forecasts = parse_probabilities(forecasts)
    prices = with_implied_probabilities(_extract_prices(snapshots))
    joined = as_of_join(
        parsed_forecasts,
        prices.drop(*both_sides("decimal_odds")),
        keys=["event_id"],
        request_order=["issued_at", "forecast_id"],
        state_order=SNAPSHOT_ORDER,
        census=forecasts.select("event_id").union(snapshots.select("event_id")),
    )
    return joined.selectExpr(
        *parsed_forecasts.columns,
        "state.snapshot_id",
        "100 * (home_prob - state.home_implied_prob) AS home_edge_points",
        "100 * (1 - home_prob - state.away_implied_prob) AS away_edge_points",
    )


def settled_forecasts(forecasts: DataFrame, linked_events: DataFrame) -> DataFrame:
    """Return each forecaster's latest valid pre-game forecast per event with a known result."""
    valid_forecasts = parse_probabilities(forecasts).filter("home_prob IS NOT NULL")
    results = linked_events.filter("home_margin IS NOT NULL").select(
        "event_id", "commence_time", "home_win"
    )
    return (
        valid_forecasts.join(results, "event_id")
        .filter("issued_at < commence_time")
        .groupBy("forecaster", "event_id", "home_win")
        .agg(
            *aliased_columns(
                home_prob="max_by(home_prob, struct(issued_at, forecast_id))"
            )
        )
    )


def evaluate_forecasters(settled: DataFrame) -> DataFrame:
    """Compute each forecaster's Brier score, log loss and exact AUC."""
    outcome_counts = metrics.count_outcomes_by_score(
        settled, ["forecaster"], "home_prob"
    )

    def mean_loss(loss_fn: Callable[[str, Column], Column]) -> Column:
        wins, losses = F.col("wins"), F.col("losses")
        weighted_loss = wins * loss_fn("score", F.lit(1)) + losses * loss_fn(
            "score", F.lit(0)
        )
        return F.sum(weighted_loss) / F.sum(wins + losses)

    return outcome_counts.groupBy("forecaster").agg(
        *aliased_columns(
            settled="sum(wins + losses)",
            brier=mean_loss(squared_error),
            log_loss=mean_loss(cross_entropy),
            auc=metrics.EXACT_AUC_SQL,
        )
    )


def forecast_offers(
    forecasts: DataFrame, snapshots: DataFrame, salt_buckets: int = OFFER_SALT_BUCKETS
) -> DataFrame:
    """Return the sides where a forecast has a positive edge over odds in the following 24 hours.

    Also works as a stream-stream join. Joining on event and day limits each forecast to two days of
    snapshots rather than the event's full history. Spark cannot split a hot key in streaming state,
    so both inputs are salted by ID and each pair of salts (the ``*_lane`` columns) forms a separate
    join key. This stores each row ``salt_buckets`` times, and the bucket count must not change once
    a stream has started.
    """

    def add_salt(df: DataFrame, prefix: str, other_prefix: str) -> DataFrame:
        salt_expr = f"int(pmod(xxhash64({prefix}_id), {salt_buckets})) AS {prefix}_lane"
        return df.selectExpr(
            "*",
            salt_expr,
            f"explode(sequence(0, {salt_buckets - 1})) AS {other_prefix}_lane",
        )

    if salt_buckets < 1:
        raise ValueError("There must be at least one lane")
    valid_forecasts = (
        parse_probabilities(forecasts)
        .filter("home_prob IS NOT NULL")
        .drop("forecaster")
    )
    forecasts_by_day = (
        valid_forecasts.distinct()
        .withColumn("issue_date", utc_date("issued_at"))
        .selectExpr(
            "* EXCEPT (issue_date)", "explode(array(issue_date, issue_date + 1)) AS day"
        )
    )
    prices = (
        _extract_prices(snapshots).distinct().withColumn("day", utc_date("fetched_at"))
    )
    forecasts_by_day = add_salt(forecasts_by_day, "forecast", "snapshot")
    prices = add_salt(prices, "snapshot", "forecast")
    joined = forecasts_by_day.join(
        prices, ["event_id", "day", "forecast_lane", "snapshot_lane"]
    ).filter(
        f"unix_micros(fetched_at) - unix_micros(issued_at) BETWEEN 0 AND {86_400 * 10**6}"
    )
    sides = stack_sides(
        joined.selectExpr("*", "1 - home_prob AS away_prob"),
        keep=["forecast_id", "snapshot_id", "event_id"],
        own=["prob", "decimal_odds"],
    )
    offers = sides.selectExpr(
        "forecast_id",
        "snapshot_id",
        "side",
        "event_id",
        "decimal_odds",
        "prob - try_divide(1, decimal_odds) AS edge",
    )
    return offers.filter(f"decimal_odds > 1 AND edge > {FLOAT_TOLERANCE}")


def _extract_prices(snapshots: DataFrame) -> DataFrame:
    return flatten_odds(snapshots).select(
        "event_id", *SNAPSHOT_ORDER, *both_sides("decimal_odds")
    )
