"""Streaming jobs for odds snapshots, raw feed responses and forecasts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from chalkline.functions.values import aliased_columns, utc_date
from chalkline.operators import fixtures, forecasts, market, predictions
from chalkline.operators.market import QUOTE_SERIES_KEY
from chalkline.operators.revisions import compute_changeset
from chalkline.runtime import checkpoint
from chalkline.sources import odds_feed
from chalkline.sources.dated_table import PeriodPartitionedTable
from chalkline.sources.keyed_table import AppendOnlyTable
from chalkline.streaming.job import StreamJob, materialize_batch, upsert_job

# Index of the 91-day period since the Unix epoch.
_QUARTER = "unix_seconds(fetched_at) DIV (91 * 86400)"
_QUOTE = {
    "snapshot_id": "bigint",
    "bookmaker": "string",
    "event_id": "string",
    "fetched_at": "timestamp",
}
QUOTE_LOG = _QUOTE | {"fair_home_prob": "double"}
PRICE_ALERTS = (
    _QUOTE
    | {"previous_snapshot_id": "bigint"}
    | dict.fromkeys(["previous_prob", "fair_home_prob", "movement"], "double")
)
LIVE_EDGES = {
    "response_id": "bigint",
    "event_id": "string",
    "fetched_at": "timestamp",
    "home_decimal_odds": "double",
    "away_decimal_odds": "double",
    "home_win_prob": "double",
    "home_edge": "double",
    "away_edge": "double",
}


def latest_odds(snapshots: DataFrame, folder: str) -> StreamJob:
    """Maintain a table of the latest valid prices per bookmaker and event."""
    quote_sql = "struct(fetched_at, snapshot_id, home_price, away_price)"
    latest_quotes = (
        market.extract_valid_quotes(snapshots)
        .groupBy(*QUOTE_SERIES_KEY)
        .agg(*aliased_columns(quote=f"max({quote_sql})"))
    )
    latest_prices = latest_quotes.select(
        *QUOTE_SERIES_KEY,
        "quote.snapshot_id",
        "quote.fetched_at",
        "quote.home_price",
        "quote.away_price",
    )
    return upsert_job(latest_prices, folder, QUOTE_SERIES_KEY)


def odds_activity(snapshots: DataFrame, folder: str) -> StreamJob:
    """Maintain exact daily counts of snapshots, events and data quality issues per league."""
    group_keys = ["league_id", "fetch_date"]
    with_fetch_date = snapshots.withColumn("fetch_date", utc_date("fetched_at"))
    flags = {
        "without_bookmakers": "nvl(array_size(bookmakers), 0) = 0",
        "after_start": "fetched_at >= commence_time",
    }
    # Streaming does not support distinct aggregations, so deduplicate first and then count.
    unique_snapshots = with_fetch_date.select(
        "snapshot_id", *group_keys, *aliased_columns(**flags)
    ).dropDuplicates(["snapshot_id"])
    unique_events = with_fetch_date.select(*group_keys, "event_id").distinct()
    counts = (
        unique_snapshots.unionByName(unique_events, allowMissingColumns=True)
        .groupBy(*group_keys)
        .agg(
            *aliased_columns(
                snapshots="count(snapshot_id)",
                listed_events="count(event_id)",
                without_bookmakers="count_if(without_bookmakers)",
                after_start="count_if(after_start)",
            )
        )
    )
    return upsert_job(counts, folder, group_keys)


def price_moves(snapshots: DataFrame, folder: str) -> StreamJob:
    """Maintain the price alerts table; a late quote can add alerts and retract others.

    Quotes and alerts are partitioned by quarter. Streaming state tracks the quarters in which each
    event was quoted, so a batch reads only the partitions for its own events.
    """
    key_cols = [*QUOTE_SERIES_KEY, "snapshot_id"]
    quote_log, alerts_table = (
        PeriodPartitionedTable(
            snapshots.sparkSession,
            f"{folder}/{name}",
            schema,
            key_cols,
            QUOTE_SERIES_KEY,
            _QUARTER,
        )
        for name, schema in (("quotes", QUOTE_LOG), ("alerts", PRICE_ALERTS))
    )

    def update_series(batch: DataFrame, label: str) -> None:
        checkpointed = checkpoint(batch)
        quote_log.write(checkpointed.filter("quarters IS NULL").distinct(), label)
        quarters = [
            row[0]
            for row in checkpointed.selectExpr("explode(quarters)").distinct().collect()
        ]
        new_quotes = quote_log.written_by(label)
        series, existing_alerts = (
            table.read_matching(new_quotes, quarters)
            for table in (quote_log, alerts_table)
        )
        alerts_table.write(
            compute_changeset(existing_alerts, market.price_moves(series), key_cols),
            label,
        )

    quotes = market.extract_valid_quotes(snapshots).select(*QUOTE_LOG)
    event_quarters = quotes.groupBy("event_id").agg(
        *aliased_columns(quarters=f"collect_set({_QUARTER})")
    )
    quotes_and_quarters = quotes.unionByName(event_quarters, allowMissingColumns=True)
    return StreamJob(
        quotes_and_quarters, folder, update_series, alerts_table.read, "update"
    )


def live_edges(
    responses: DataFrame,
    teams: DataFrame,
    profiles: DataFrame,
    home_win_prob: Column,
    folder: str,
) -> StreamJob:
    """Log probabilities and edges per fetch, quarantining invalid responses instead of failing."""
    spark = responses.sparkSession
    edge_log = AppendOnlyTable(spark, f"{folder}/edges", LIVE_EDGES)
    quarantine = AppendOnlyTable(spark, f"{folder}/quarantine", odds_feed.QUARANTINE)
    profiles = checkpoint(profiles)

    def score_responses(batch: DataFrame, label: str) -> None:
        listings = checkpoint(batch)
        quarantine.write(odds_feed.get_quarantined_listings(listings), label)
        accepted = odds_feed.get_accepted_listings(listings)
        events = fixtures.upcoming_fixtures(
            accepted, teams, per=["response_id", "fetched_at"]
        )
        edge_log.write(
            predictions.predict_matchups(events, profiles, home_win_prob), label
        )

    listings_stream = fixtures.flatten_odds(odds_feed.validate_listings(responses))
    return StreamJob(listings_stream, folder, score_responses, edge_log.read)


def forecast_offers(
    opinions: DataFrame,
    snapshots: DataFrame,
    folder: str,
    lanes: int = forecasts.OFFER_SALT_BUCKETS,
) -> StreamJob:
    """Log each positive edge as soon as both its forecast and its price have arrived."""
    offers = forecasts.forecast_offers(opinions, snapshots, lanes)
    offer_log = AppendOnlyTable(
        opinions.sparkSession, f"{folder}/offers", dict(offers.dtypes)
    )
    return StreamJob(
        offers,
        folder,
        lambda batch, label: materialize_batch(offer_log, batch, label),
        offer_log.read,
    )
