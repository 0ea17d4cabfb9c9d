"""Bookmaker prices, margins and line movements derived from archived odds snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chalkline.functions.odds import outcome_price
from chalkline.functions.values import (
    FLOAT_TOLERANCE,
    expand_struct_once,
    aliased_columns,
    utc_date,
)
from chalkline.operators.fixtures import latest_events
from chalkline.operators.ordered import OrderedGroups
from chalkline.operators.skew import join_group_aggregate
from chalkline.schemas import SIDES, SNAPSHOT_ORDER

QUOTE_SERIES_KEY = ("event_id", "bookmaker")
PRICE_MOVE_THRESHOLD = 0.05


def extract_valid_quotes(snapshots: DataFrame) -> DataFrame:
    """Extract valid two-sided quotes without deduplicating snapshots. Supports streaming.

    Only the first entry for each named bookmaker is used, and both prices must exceed 1.
    """
    price_exprs = {
        f"{side}_price": outcome_price("outcomes", f"{side}_team") for side in SIDES
    }
    snapshot_cols = ["event_id", "league_id", "fetched_at", "commence_time"]
    quotes = (
        snapshots.selectExpr("*", "bookmakers.bookmaker AS names")
        .selectExpr("*", "posexplode(bookmakers) AS (place, entry)")
        .filter("array_position(names, entry.bookmaker) = place + 1")
        .selectExpr(
            "*", "entry.bookmaker", "get(entry.markets, 0).outcomes AS outcomes"
        )
        .select(
            "snapshot_id",
            "bookmaker",
            *snapshot_cols,
            expand_struct_once(F.struct(*aliased_columns(**price_exprs))),
        )
    )
    return quotes.filter("home_price > 1 AND away_price > 1").selectExpr(
        "*",
        "1 / home_price + 1 / away_price - 1 AS overround",
        "(1 / home_price) / (1 / home_price + 1 / away_price) AS fair_home_prob",
    )


def bookmaker_quotes(snapshots: DataFrame, *columns: str) -> DataFrame:
    """Return deduplicated quotes per snapshot and bookmaker, optionally limited to ``columns``."""
    quotes = extract_valid_quotes(snapshots)
    return (
        quotes.select("snapshot_id", "bookmaker", *columns) if columns else quotes
    ).distinct()


def best_prices(snapshots: DataFrame) -> DataFrame:
    """Find each side's best price per snapshot and flag arbitrage opportunities."""
    best_quotes = (
        extract_valid_quotes(snapshots)
        .groupBy("snapshot_id", "event_id")
        .agg(
            *aliased_columns(
                quotes="size(collect_set(bookmaker))",
                home="min(struct(-home_price AS discount, bookmaker))",
                away="min(struct(-away_price AS discount, bookmaker))",
            )
        )
    )
    return best_quotes.selectExpr(
        "snapshot_id",
        "event_id",
        "quotes",
        *(f"-{side}.discount AS best_{side}_price" for side in SIDES),
        *(f"{side}.bookmaker AS {side}_bookmaker" for side in SIDES),
        "1 / best_home_price + 1 / best_away_price AS implied_total",
        f"1 - implied_total > {FLOAT_TOLERANCE} AS arbitrage",
    )


def bookmaker_margins(snapshots: DataFrame) -> DataFrame:
    """Compute each bookmaker's mean and exact median margin (overround) per month.

    The groups are few and very large, so the median is derived from cumulative counts over the
    distinct margins. Spark's built-in median would collect each group's values in a single task.
    """
    group_cols = ["bookmaker", "month_start"]
    quotes = (
        bookmaker_quotes(snapshots, "event_id", "fetched_at", "overround")
        .withColumn("fetch_date", utc_date("fetched_at"))
        .selectExpr(
            "bookmaker",
            "trunc(fetch_date, 'month') AS month_start",
            "event_id",
            "overround",
        )
    )
    # Count quotes per margin and distinct events in one pass. Event rows have a null margin.
    counts = quotes.groupingSets(
        [[*group_cols, "overround"], [*group_cols, "event_id"]],
        *group_cols,
        "overround",
        "event_id",
    ).agg(*aliased_columns(equal="count(*)"))
    margin_counts = counts.groupBy(*group_cols, "overround").agg(
        *aliased_columns(
            equal="sum(equal) FILTER (WHERE event_id IS NULL)", events="count(event_id)"
        )
    )
    ordered = OrderedGroups.of(margin_counts, group_cols, ["overround"])
    totals = ordered.rows.groupBy(*group_cols).agg(
        *aliased_columns(
            quotes="sum(equal)",
            listed_events="sum(events)",
            mean_overround="sum(equal * overround) / sum(equal)",
        )
    )
    ranked = join_group_aggregate(
        ordered.with_totals_before(lower="equal").rows, totals, group_cols
    )
    median_rows = ranked.filter("2 * lower <= quotes AND 2 * (lower + equal) >= quotes")
    passthrough_aggs = {
        name: f"max({name})" for name in totals.columns if name not in group_cols
    }
    return median_rows.groupBy(*group_cols).agg(
        *aliased_columns(**passthrough_aggs, median_overround="avg(overround)")
    )


def market_lines(snapshots: DataFrame) -> DataFrame:
    """Compute each event's pregame opening and closing probability, averaged across bookmakers."""
    # Duplicate snapshots repeat every quote equally, so they do not affect the mean.
    consensus = (
        extract_valid_quotes(snapshots)
        .groupBy("event_id", *SNAPSHOT_ORDER)
        .agg(*aliased_columns(consensus="avg(fair_home_prob)"))
    )
    start_times = latest_events(snapshots).select("event_id", "commence_time")
    pregame = join_group_aggregate(consensus, start_times, ["event_id"]).filter(
        "fetched_at < commence_time"
    )
    sort_key = f"struct({', '.join(SNAPSHOT_ORDER)})"
    lines = pregame.groupBy("event_id").agg(
        *aliased_columns(
            snapshots="count(*)",
            opened_at="min(fetched_at)",
            closed_at="max(fetched_at)",
            open_prob=f"min_by(consensus, {sort_key})",
            close_prob=f"max_by(consensus, {sort_key})",
            low_prob="min(consensus)",
            high_prob="max(consensus)",
        )
    )
    return lines.selectExpr("*", "close_prob - open_prob AS movement")


def closing_lines(links: DataFrame, lines: DataFrame, *keep_cols: str) -> DataFrame:
    """Return each linked game's closing probability, using the lowest event ID if several match."""
    linked_lines = links.filter("game_id IS NOT NULL").join(lines, "event_id")
    return linked_lines.groupBy("game_id", *keep_cols).agg(
        *aliased_columns(market_prob="min_by(close_prob, event_id)")
    )


def price_history(snapshots: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of home and away prices per event and bookmaker."""
    price_cols = ["home_price", "away_price"]
    quotes = extract_valid_quotes(snapshots).select(
        *QUOTE_SERIES_KEY, *SNAPSHOT_ORDER, *price_cols
    )
    quote_series = OrderedGroups.of(
        quotes, QUOTE_SERIES_KEY, SNAPSHOT_ORDER, census=snapshots
    )
    # Copy each period's first quote into the previous period to set that period's valid_to.
    exploded = quote_series.with_runs("run_no", price_cols).rows.selectExpr(
        "*",
        "explode(IF(starts_run AND run_no > 1, array(false, true), array(false))) AS closes",
    )
    periods = exploded.selectExpr("*", "run_no - int(closes) AS period_no")
    return periods.groupBy(*QUOTE_SERIES_KEY, "period_no").agg(
        *aliased_columns(
            home_price="min(home_price) FILTER (WHERE NOT closes)",
            away_price="min(away_price) FILTER (WHERE NOT closes)",
            valid_from="min(fetched_at)",
            valid_to="min(fetched_at) FILTER (WHERE closes)",
            quotes="count_if(NOT closes)",
        )
    )


def price_moves(
    quotes: DataFrame, threshold: float = PRICE_MOVE_THRESHOLD
) -> DataFrame:
    """Return quotes whose fair probability moved more than ``threshold`` from the prior quote."""
    with_previous = OrderedGroups.of(
        quotes, QUOTE_SERIES_KEY, SNAPSHOT_ORDER
    ).with_latest_before(
        previous_snapshot_id="snapshot_id", previous_prob="fair_home_prob"
    )
    moves = with_previous.rows.selectExpr(
        "snapshot_id",
        "bookmaker",
        "event_id",
        "fetched_at",
        "previous_snapshot_id",
        "previous_prob",
        "fair_home_prob",
        "fair_home_prob - previous_prob AS movement",
    )
    return moves.filter(f"abs(movement) > double({threshold + FLOAT_TOLERANCE})")
