"""Ingestion, export and data quality jobs for plays and odds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from chalkline.operators import fixtures, names, quality
from chalkline.operators.skew import repartition_for_parallelism
from chalkline.plans.dataset import Dataset
from chalkline.runtime import checkpoint, resolve_output_folder, short_scan_tasks
from chalkline.sources import odds_feed, play_files, stores
from chalkline.sources.tables import load_seasons, read_table

MODEL_SEASONS = (2024, 2025)


def export_plays(plays: DataFrame, path: str, label: str = "run") -> None:
    """Write plays as multiple CSV files, so readers need not scan for record boundaries."""
    repartitioned = repartition_for_parallelism(plays, "game_id")
    with short_scan_tasks(plays.sparkSession):
        stores.write_plays_csv(repartitioned, path, label)


def export_season_plays(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seasons: Sequence[int] = MODEL_SEASONS,
) -> DataFrame:
    """Export the given seasons as CSV, then read the files back and return per-season totals."""
    path = f"{resolve_output_folder(spark, output_dir)}/plays_csv"
    export_plays(load_seasons(spark, data_dir, seasons), path)
    return quality.export_summary(stores.read_plays_csv(spark, path))


def read_play_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load landed CSV files into a typed table, and quarantine invalid files and records."""
    folder = resolve_output_folder(spark, output_dir)
    files = repartition_for_parallelism(
        read_table(spark, data_dir, "play_files"), "file_id"
    )
    validated = checkpoint(play_files.validate_records(files))
    stores.write_table(
        play_files.get_quarantined_records(validated), f"{folder}/play_quarantine"
    )
    return stores.publish_and_read(
        play_files.accepted_plays(validated), f"{folder}/landed_plays"
    )


def ingest_odds_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the feed's upcoming fixtures and quarantine invalid listings; fail if none is valid."""
    data = Dataset(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    listings = checkpoint(data.listings)
    stores.write_table(
        odds_feed.get_quarantined_listings(listings), f"{folder}/feed_quarantine"
    )
    accepted = odds_feed.require_events(odds_feed.get_accepted_listings(listings))
    return stores.publish_and_read(
        fixtures.upcoming_fixtures(accepted, data.teams), f"{folder}/fixtures"
    )


def odds_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw response's status and its counts of listed, incomplete and priced events."""
    return fixtures.feed_health(
        odds_feed.parse_responses(Dataset(spark, data_dir).responses)
    )


def play_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate, late-arriving and inconsistent plays and games per league and season."""
    return quality.play_quality_audit(Dataset(spark, data_dir).plays)


def epa_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of play EPA per league and play type."""
    return quality.epa_quantiles(Dataset(spark, data_dir).plays)


def distinct_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of games, teams and passers, per month and overall."""
    return quality.distinct_coverage(Dataset(spark, data_dir).plays)


def team_name_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which feed team names would silently be scored with default features, and why."""
    data = Dataset(spark, data_dir)
    return names.name_coverage(data.snapshots, data.teams, data.games)


def suggest_team_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the best-matching known team for each feed name missing from the team table."""
    data = Dataset(spark, data_dir)
    return names.suggest_aliases(data.snapshots, data.teams)


def infer_team_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer team codes for unmapped or wrongly mapped feed names from opponents and game dates."""
    data = Dataset(spark, data_dir)
    return names.infer_codes(data.events, data.games)
