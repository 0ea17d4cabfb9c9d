"""Pipeline from raw files to published pages: validate plays and odds, train, predict, report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chalkline.models.network import load_network
from chalkline.operators import fixtures
from chalkline.operators.games import reconcile_games
from chalkline.plans.dataset import Dataset
from chalkline.plans.modelling import train_win_model
from chalkline.plans.stages import Stage, run_stages
from chalkline.plans.upcoming import predict_from_store, publish_report
from chalkline.runtime import checkpoint, resolve_output_folder
from chalkline.schemas import FEATURES, FIXTURES, PREDICTIONS, both_sides
from chalkline.sources import landing, odds_feed, play_files, site, stores
from chalkline.sources.folders import make_run_label
from chalkline.sources.tables import compute_files_checksum


def publish_from_raw_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str = "run",
    plays_csv: str | None = None,
    odds_json: str | None = None,
    teams_csv: str | None = None,
) -> DataFrame:
    """Train on raw play files, score the raw odds feed, and publish a page per league.

    Returns each upcoming game's features, odds, probability and edges, and its position on the
    site as ``page`` and ``row_no``.

    The inputs are the tables ``play_files``, ``odds_responses`` and ``teams``. Each can be
    overridden with a file or folder path: play CSV files of any size and layout, saved odds feed
    responses, and a CSV of ``team_name`` and ``team``. The league is read from partition folders
    named ``league_id=<n>``.

    Invalid files, records and responses do not fail the run. They are written to
    ``play_quarantine`` and ``feed_quarantine`` with a reason. The run does fail if a stage has no
    valid plays or events, leaving the previously published pages in place. A rerun resumes at the
    first stage that is incomplete or whose input files were added, modified or deleted. New odds
    therefore do not trigger retraining, and only new or modified play files are parsed.
    """
    data = Dataset(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)

    def ingest_plays(label: str) -> None:
        if plays_csv:
            landing.ingest_paths(spark, plays_csv, folder, label, run_id)
        else:
            landing.ingest_texts(data.table("play_files"), folder, label, run_id)

    def build(label: str) -> None:
        plays = stores.read_stored(
            spark, f"{folder}/{landing.PLAYS}", play_files.LANDED_PLAYS
        )
        train_win_model(reconcile_games(plays), folder, label)

    def ingest_odds(label: str) -> None:
        responses = (
            odds_feed.read_responses(spark, odds_json) if odds_json else data.responses
        )
        listings = checkpoint(
            fixtures.flatten_odds(odds_feed.validate_listings(responses))
        )
        quarantined = odds_feed.get_quarantined_listings(listings)
        stores.write_table(quarantined, f"{folder}/feed_quarantine", label=label)
        accepted = odds_feed.require_events(odds_feed.get_accepted_listings(listings))
        teams = stores.read_teams_csv(spark, teams_csv) if teams_csv else data.teams
        upcoming = fixtures.upcoming_fixtures(accepted, teams)
        stores.write_table(upcoming, f"{folder}/fixtures", label=label)

    def predict(label: str) -> None:
        upcoming = stores.read_stored(spark, f"{folder}/fixtures", FIXTURES)
        network = load_network(spark, f"{folder}/model")
        scored = predict_from_store(upcoming, f"{folder}/features", network)
        with_features = scored.select(*PREDICTIONS, *FEATURES)
        stores.write_predictions(with_features, f"{folder}/predictions", label)

    def report(label: str) -> None:
        publish_report(spark, folder, label)

    def compute_input_checksum(table: str, path: str | None) -> int | None:
        return compute_files_checksum(spark, path or f"{data_dir}/{table}.parquet")

    training_label = make_run_label(
        run_id, compute_input_checksum("play_files", plays_csv)
    )
    feed_checksums = compute_input_checksum(
        "odds_responses", odds_json
    ), compute_input_checksum("teams", teams_csv)
    prediction_label = make_run_label(run_id, training_label, feed_checksums)
    stages = (
        Stage(ingest_plays, training_label, landing.OUTPUTS),
        Stage(
            build, training_label, ["features", "learning_curve", "model", "metrics"]
        ),
        Stage(ingest_odds, prediction_label, ["feed_quarantine", "fixtures"]),
        Stage(predict, prediction_label, ["predictions"]),
        Stage(report, prediction_label, [f"site/{site.PUBLICATIONS}"]),
    )
    run_stages(spark, folder, stages)

    predictions = fixtures.with_us_odds(
        stores.read_predictions(spark, f"{folder}/predictions")
    )
    return site.with_page_positions(predictions).select(
        "event_id",
        "league_id",
        *FEATURES,
        *both_sides("us_odds"),
        "home_win_prob",
        *both_sides("edge"),
        "page",
        "row_no",
    )
